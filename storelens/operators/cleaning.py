"""Cleaning of the raw order feed and the customer master.

The order feed arrives with text dates and numbers, repeated order ids
(re-sent corrections and exact redeliveries) and invalid rows. Cleaning is:

1. keep-first: per order id (NULL ids form one group) keep only the record
   with the smallest ``feed_seq``; this happens *before* validation, so an
   order whose first record is bad is lost even if a later one is good;
2. parse dates and numbers (unreadable values become NULL, an unreadable
   discount becomes 0);
3. drop rows missing an id or a readable date;
4. keep rows whose quantity and unit price exceed zero;
5. recompute revenue in cents.

Keep-first is planned to survive skew: it is one aggregate per order id that
Spark combines map-side before the shuffle, so a hot or NULL order id
arrives as one row per task. Loads that keep every column shuffle only orders
with several records (``keep_first_in_place``). The reject report, which must
keep every row, joins the feed back to its first sequence numbers on
``(order_id, feed_seq)``, a nearly unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import round_half_even
from storelens.functions.parsing import as_number, as_timestamp
from storelens.llm.rows import mark_likely_rows

ORDER_KEY = "order_id"
SEQUENCE = "feed_seq"

# Column order of a cleaned order table.
CLEAN_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "status",
    "selling_price",
    "unit_price",
    "discount_pct",
    "revenue",
    "region_hint",
    "ingested_at",
    "feed_seq",
]

_ORDINAL = "_arrival"
_FIRST = "_is_first"
_COPY = "_copy"


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def _parsed(df: DataFrame, name: str, default_zero: bool = False) -> Column:
    if name not in df.columns:
        return F.lit(0.0 if default_zero else None).cast("double")
    value = as_number(F.col(name), _dtype(df, name))
    return F.coalesce(value, F.lit(0.0)) if default_zero else value


def _parsed_date(df: DataFrame, name: str = "order_date") -> Column:
    if name not in df.columns:
        return F.lit(None).cast("timestamp_ntz")
    return as_timestamp(F.col(name), _dtype(df, name))


def revenue_expr(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity * unit_price * (1 - discount), left to right in doubles, in cents."""
    return round_half_even(quantity * unit_price * (F.lit(1.0) - discount), 2)


def _with_arrival(df: DataFrame, order_by: str) -> tuple[DataFrame, str]:
    """Make sure there is a column that orders deliveries.

    Feeds carry ``feed_seq``. For tables without it, the scan order stands
    in, taken directly on the input before any shuffle.
    """
    if order_by in df.columns:
        return df, order_by
    return df.withColumn(_ORDINAL, F.monotonically_increasing_id()), _ORDINAL


def mark_first_records(df: DataFrame, key: str = ORDER_KEY, order_by: str = SEQUENCE) -> DataFrame:
    """Tag every row: ``_is_first`` for records that keep-first retains and
    ``_copy`` numbering exact redeliveries of one record (1 for the first copy).

    Rows are not dropped. A record is identified by (key, order_by); exact
    copies share both and are identical.
    """
    df, seq = _with_arrival(df, order_by)
    firsts = df.groupBy(key).agg(F.min(seq).alias("_first_seq")).withColumnRenamed(key, "_first_key")
    joined = df.join(
        firsts,
        on=[F.col(key).eqNullSafe(F.col("_first_key")), F.col(seq) == F.col("_first_seq")],
        how="left",
    )
    copies = Window.partitionBy(key, seq).orderBy(seq)
    return (
        joined.withColumn(_FIRST, F.col("_first_seq").isNotNull())
        .drop("_first_key", "_first_seq")
        .withColumn(_COPY, F.row_number().over(copies))
    )


def dedup_keep_first(df: DataFrame, key: str = ORDER_KEY, order_by: str = SEQUENCE) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the earliest delivery.

    All columns are returned raw and unchanged. The result depends only on
    ``order_by`` (``feed_seq``), not on file order or partitioning.

    Planned as a single aggregate: the minimum of (order_by, other columns)
    per key. Spark combines it map-side before the one shuffle, so a hot or
    NULL key is reduced to one row per task before it travels, and the sort
    behind the aggregate spills instead of holding a group in memory. Exact
    copies are identical, so the tie among them is immaterial.
    """
    df, seq = _with_arrival(df, order_by)
    rest = [c for c in df.columns if c not in (key, seq)]
    first = df.groupBy(key).agg(F.min(F.struct(seq, *rest)).alias("_first"))
    kept = first.select(key, *[F.col(f"_first.{c}").alias(c) for c in (seq, *rest)])
    return kept.select(*[c for c in df.columns if c != _ORDINAL])


def keep_first_in_place(df: DataFrame, key: str = ORDER_KEY, order_by: str = SEQUENCE) -> DataFrame:
    """The rows of ``dedup_keep_first`` for wide tables in which most keys have one record.

    Counting the records of each key moves keys alone. Rows whose key surely
    has no other record then pass through, neither sorted nor shuffled; only
    the rest is deduplicated. The input is read once more for that.
    """
    df, seq = _with_arrival(df, order_by)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_records")).where("_records > 1")
    marked = mark_likely_rows(df, repeated, key)
    firsts = dedup_keep_first(marked.where("likely").drop("likely"), key, seq)
    return marked.where("not likely").drop("likely", _ORDINAL).unionByName(firsts)


def coerce_dates(feed: DataFrame) -> DataFrame:
    """Raw and parsed order date of every feed row; nothing is dropped."""
    return feed.select(
        SEQUENCE,
        ORDER_KEY,
        F.col("order_date").cast("string").alias("order_date_text"),
        _parsed_date(feed).alias("order_date"),
    )


def coerce_numerics(feed: DataFrame) -> DataFrame:
    """Quantity, unit price and discount of every feed row as doubles.

    Unreadable quantity or price is NULL; a NULL or unreadable discount is 0.
    """
    return feed.select(
        SEQUENCE,
        ORDER_KEY,
        _parsed(feed, "quantity").alias("quantity"),
        _parsed(feed, "unit_price").alias("unit_price"),
        _parsed(feed, "discount_pct", default_zero=True).alias("discount_pct"),
    )


def drop_missing_keys(feed: DataFrame) -> DataFrame:
    """Feed rows that carry all three ids and a readable order date."""
    typed = feed.select(SEQUENCE, ORDER_KEY, "customer_id", "product_id", _parsed_date(feed).alias("order_date"))
    return typed.dropna(subset=[ORDER_KEY, "customer_id", "product_id", "order_date"])


def filter_positive(feed: DataFrame) -> DataFrame:
    """Feed rows whose quantity and unit price both read as numbers above zero."""
    typed = feed.select(
        SEQUENCE,
        ORDER_KEY,
        _parsed(feed, "quantity").alias("quantity"),
        _parsed(feed, "unit_price").alias("unit_price"),
    )
    return typed.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def derive_revenue(feed: DataFrame) -> DataFrame:
    """Recomputed revenue in cents for every feed row; incoming revenue is ignored."""
    typed = feed.select(
        SEQUENCE,
        ORDER_KEY,
        _parsed(feed, "quantity").alias("quantity"),
        _parsed(feed, "unit_price").alias("unit_price"),
        _parsed(feed, "discount_pct", default_zero=True).alias("discount_pct"),
    )
    return typed.withColumn(
        "revenue", revenue_expr(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    )


def typed_order_scan(feed: DataFrame) -> DataFrame:
    """Every feed row with text fields parsed into declared types.

    Unlike cleaning, an unreadable or NULL discount stays NULL here, and no
    row is dropped or deduplicated.
    """
    return feed.select(
        ORDER_KEY,
        "customer_id",
        "product_id",
        _parsed_date(feed).alias("order_date"),
        _parsed(feed, "quantity").alias("quantity"),
        F.col("status").cast("string").alias("status"),
        F.col("selling_price").cast("double").alias("selling_price"),
        _parsed(feed, "unit_price").alias("unit_price"),
        _parsed(feed, "discount_pct").alias("discount_pct"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("region_hint").cast("string").alias("region_hint"),
        "ingested_at",
        SEQUENCE,
    )


def parse_feed_fields(df: DataFrame) -> DataFrame:
    """Parse the fields cleaning judges; other columns pass through unchanged."""
    replacements = {
        "order_date": _parsed_date(df),
        "quantity": _parsed(df, "quantity"),
        "unit_price": _parsed(df, "unit_price"),
        "discount_pct": _parsed(df, "discount_pct", default_zero=True),
    }
    cols = [replacements.pop(c).alias(c) if c in replacements else F.col(c) for c in df.columns]
    cols += [expr.alias(name) for name, expr in replacements.items()]
    return df.select(*cols)


def reject_reason() -> Column:
    """Why a parsed first record fails validation, or NULL when it passes.

    The first failing rule wins: ids, then date, then quantity, then price.
    """
    return (
        F.when(
            F.col(ORDER_KEY).isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull(),
            F.lit("missing_key"),
        )
        .when(F.col("order_date").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity"))
        .when(~F.coalesce(F.col("unit_price") > 0, F.lit(False)), F.lit("bad_price"))
    )


def _ensure_columns(df: DataFrame, names: list[str]) -> DataFrame:
    for name in names:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("long"))
    return df


def validate_and_price(first_records: DataFrame) -> DataFrame:
    """Steps 2 to 5 of cleaning, applied to rows already reduced by keep-first."""
    typed = parse_feed_fields(_ensure_columns(first_records, [ORDER_KEY, "customer_id", "product_id"]))
    valid = typed.filter(reject_reason().isNull())
    priced = valid.withColumn(
        "revenue", revenue_expr(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    )
    ordered = [c for c in CLEAN_COLUMNS if c in priced.columns]
    extra = [c for c in priced.columns if c not in CLEAN_COLUMNS and not c.startswith("_")]
    return priced.select(*ordered, *extra)


# Columns the cleaning rules read; everything else only passes through.
RULE_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "discount_pct", "feed_seq")


def clean_orders(
    feed: DataFrame, key: str = ORDER_KEY, order_by: str = SEQUENCE, keep: Sequence[str] | None = None
) -> DataFrame:
    """The clean order table: one row per surviving order id.

    status, selling_price, region_hint, ingested_at and feed_seq pass through
    unchanged; status is not normalised and foreign keys are not checked.
    Works on any table that has the columns it judges, so narrow inputs
    (without status or feed_seq, say) clean the same way.

    ``keep`` names the pass-through columns a caller needs (all by default).
    Naming them lets the scan skip the others: keep-first carries every
    column it is given through its aggregate, where the optimizer cannot
    prune them.
    """
    if keep is not None:
        wanted = set(RULE_COLUMNS) | {key, order_by} | set(keep)
        feed = feed.select(*[c for c in feed.columns if c in wanted])
    return validate_and_price(dedup_keep_first(feed, key, order_by))


def order_rejects(feed: DataFrame) -> DataFrame:
    """Every feed row that cleaning leaves out, with the first reason that applies.

    'duplicate' covers rows that keep-first drops, including all but one copy
    of a redelivered record. Clean rows plus rejected rows account for every
    feed row.
    """
    marked = mark_first_records(feed)
    typed = marked.select(
        SEQUENCE,
        ORDER_KEY,
        "customer_id",
        "product_id",
        F.col("order_date").alias("_raw_date"),
        F.col("quantity").alias("_raw_quantity"),
        F.col("unit_price").alias("_raw_price"),
        _parsed_date(marked).alias("order_date"),
        _parsed(marked, "quantity").alias("quantity"),
        _parsed(marked, "unit_price").alias("unit_price"),
        _FIRST,
        _COPY,
    )
    reason = F.when(F.col(_FIRST) & (F.col(_COPY) == 1), reject_reason()).otherwise(F.lit("duplicate"))
    return (
        typed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            SEQUENCE,
            ORDER_KEY,
            "reason",
            F.col("_raw_date").cast("string").alias("order_date"),
            F.col("_raw_quantity").cast("string").alias("quantity"),
            F.col("_raw_price").cast("string").alias("unit_price"),
        )
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Every customer, with signup_date parsed (unreadable dates become NULL).

    Names, regions and segments are kept exactly as stored.
    """
    return customers.select(
        "customer_id",
        "customer_name",
        "region",
        "segment",
        as_timestamp(F.col("signup_date"), customers.schema["signup_date"].dataType).alias("signup_date"),
    )


def orphan_orders(clean: DataFrame, catalog: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders whose product or customer is unknown to the catalog or customer master.

    ``missing`` is 'product', 'customer' or 'both'. Both masters have one row
    per key, so only their keys take part in plain joins, which adaptive
    execution can split where one customer or product has very many orders.
    """
    products = catalog.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_has_product"))
    buyers = customers.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_has_customer"))
    looked_up = (
        clean.select(ORDER_KEY, "customer_id", "product_id", "status", "revenue")
        .join(products, F.col("product_id") == F.col("_pid"), "left")
        .join(buyers, F.col("customer_id") == F.col("_cid"), "left")
    )
    no_product = F.col("_has_product").isNull()
    no_customer = F.col("_has_customer").isNull()
    missing = (
        F.when(no_product & no_customer, F.lit("both"))
        .when(no_product, F.lit("product"))
        .when(no_customer, F.lit("customer"))
    )
    return (
        looked_up.withColumn("missing", missing)
        .filter(F.col("missing").isNotNull())
        .select(ORDER_KEY, "customer_id", "product_id", "status", "revenue", "missing")
    )
