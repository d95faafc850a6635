"""Batch jobs: load and publish, export, lookups, retraining and report refresh.

Each job takes DataFrames of the raw tables and folder locations as
arguments and names no fixed path. Intermediate results that several steps
share (the clean orders, the daily series) are computed once: the clean
orders are published first and later steps read the published table; the
daily series is checkpointed to the session's checkpoint folder, which also
cuts its lineage back to the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storelens.operators import generate, kpis, reports
from storelens.operators.anomaly import detect_anomalies
from storelens.operators.cleaning import clean_customers, keep_first_in_place, validate_and_price
from storelens.operators.forecast import (
    ForestSettings,
    forecast_next_days,
    load_or_train,
    save_forecaster,
    train_forecaster,
)
from storelens.operators.timeseries import chronological_split, daily_series
from storelens.session import checkpointed, drop_staged, stage_table
from storelens.sources.published import (
    CUSTOMERS,
    INVENTORY,
    MONTH_COLUMN,
    ORDERS,
    PRODUCTS,
    TableStore,
    export_csv,
    export_orders,
    publish_orders,
    read_csv_export,
    read_published_orders,
)


@dataclass
class RawTables:
    """The four raw inputs of a load."""

    order_feed: DataFrame
    customer_master: DataFrame
    product_catalog: DataFrame
    stock_snapshot: DataFrame

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> RawTables:
        return cls(
            tables["order_feed"], tables["customer_master"], tables["product_catalog"], tables["stock_snapshot"]
        )


def publish_tables(store: TableStore, raw: RawTables) -> DataFrame:
    """Replace the published customers, products, orders and inventory.

    Orders are cleaned and stored partitioned by order month; customers get
    their signup dates parsed; products and inventory are published as they
    arrive, orphans included. Returns one row per published month partition
    with its row count, read back from the published orders.
    """
    # Range partitioning reads its input twice, so first records are told apart once and written.
    firsts = stage_table(keep_first_in_place(raw.order_feed), "first-records")
    publish_orders(store, validate_and_price(firsts))
    drop_staged(firsts)
    store.publish(CUSTOMERS, clean_customers(raw.customer_master))
    store.publish(PRODUCTS, raw.product_catalog)
    store.publish(INVENTORY, raw.stock_snapshot)
    published = read_published_orders(store, keep_month=True)
    return (
        published.groupBy(F.col(MONTH_COLUMN).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .orderBy("month")
    )


def export_clean_orders(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write clean orders as a CSV folder (header, overwrite) and read them back."""
    export_orders(clean, path)
    return read_csv_export(spark, path)


def published_counts(store: TableStore) -> DataFrame:
    """Row count of each published table, read back from storage."""
    spark = store.spark
    counts = {name: store.read(name).count() for name in (CUSTOMERS, PRODUCTS, INVENTORY)}
    counts[ORDERS] = read_published_orders(store).count()
    rows = [(name, counts[name]) for name in (CUSTOMERS, PRODUCTS, ORDERS, INVENTORY)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_etl(store: TableStore, raw: RawTables, export_path: str) -> DataFrame:
    """Batch load: clean and publish all four tables, then export clean orders.

    The export reads the freshly published orders instead of cleaning again.
    Returns (table_name, row_count) for the published tables; running twice
    on the same input replaces every table with identical contents.
    """
    publish_tables(store, raw)
    export_orders(read_published_orders(store), export_path)
    return published_counts(store)


def customer_order_history(store: TableStore, customer_id: int | None) -> DataFrame:
    """All published orders of one customer, oldest first.

    The equality filter reaches the Parquet scan, where row groups whose
    customer range excludes the id are skipped (files are clustered by
    customer within each month).
    """
    orders = read_published_orders(store)
    if customer_id is None:
        orders = orders.limit(0)
    else:
        orders = orders.filter(F.col("customer_id") == F.lit(int(customer_id)))
    return orders.orderBy("order_date", "order_id").select(
        "order_id", "order_date", "product_id", "quantity", "unit_price", "discount_pct", "status", "revenue"
    )


def orders_in_date_range(store: TableStore, start: str, end: str) -> DataFrame:
    """Published orders with start <= order_date < end (time of day counts).

    A filter on the month partition column prunes folders outside the range
    before the exact timestamp filter runs.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    orders = read_published_orders(store, keep_month=True)
    pruned = orders.filter(
        (F.col(MONTH_COLUMN) >= F.date_format(lo, "yyyy-MM")) & (F.col(MONTH_COLUMN) <= F.date_format(hi, "yyyy-MM"))
    )
    return pruned.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi)).drop(MONTH_COLUMN)


def shared_daily_series(orders: DataFrame, checkpoint: bool = True) -> DataFrame:
    """The business-wide daily series, computed once for all its consumers."""
    series = daily_series(orders)
    return checkpointed(series) if checkpoint else series.cache()


def refresh_and_retrain(
    store: TableStore, raw: RawTables, export_path: str, model_store: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Load and publish everything, then always retrain and save the forecaster.

    Fails after publishing, leaving any saved model in place, when the series
    is shorter than the training minimum. Returns the new model's split sizes
    and holdout metrics.
    """
    run_etl(store, raw, export_path)
    series = shared_daily_series(read_published_orders(store))
    trained = train_forecaster(chronological_split(series), settings)
    save_forecaster(trained, model_store)
    return trained.metadata.select("training_rows", "test_rows", "mae", "rmse", "r2")


REPORTS = (
    "headline_metrics",
    "monthly_kpis",
    "executive_summary",
    "top_products",
    "customer_segments",
    "revenue_mix",
    "forecast_table",
    "forecast_model_metrics",
    "recent_anomalies",
    "at_risk_inventory",
    "data_quality_summary",
)


def build_reports(store: TableStore, model_store: str, settings: ForestSettings = ForestSettings()) -> dict[str, DataFrame]:
    """Every dashboard report, from one daily series, one model and one anomaly run."""
    orders = read_published_orders(store)
    customers = store.read(CUSTOMERS)
    products = store.read(PRODUCTS)
    inventory = store.read(INVENTORY)

    series = shared_daily_series(orders)
    model, metadata = load_or_train(store.spark, model_store, lambda: chronological_split(series), settings)
    anomalies = checkpointed(detect_anomalies(series))
    forecast = checkpointed(forecast_next_days(model, series))
    monthly = checkpointed(kpis.monthly_kpis(orders))
    segments = kpis.customer_segments(orders, customers)
    return {
        "headline_metrics": kpis.headline_metrics(orders),
        "monthly_kpis": monthly,
        "executive_summary": reports.executive_summary(monthly, anomalies, forecast),
        "top_products": kpis.top_products(orders, products, 10),
        "customer_segments": segments,
        "revenue_mix": reports.revenue_mix(segments),
        "forecast_table": reports.forecast_table(forecast),
        "forecast_model_metrics": metadata.select("mae", "rmse", "r2"),
        "recent_anomalies": reports.recent_anomalies(anomalies),
        "at_risk_inventory": reports.at_risk_inventory(inventory),
        "data_quality_summary": kpis.data_quality_summary(customers, products, orders, inventory),
    }


def dashboard_refresh(
    store: TableStore, reports_store: TableStore, model_store: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rewrite every report table; returns (report, row_count) for all but recent_anomalies."""
    built = build_reports(store, model_store, settings)
    counts = []
    for name in REPORTS:
        reports_store.publish(name, built[name])
        if name != "recent_anomalies":
            counts.append((name, reports_store.read(name).count()))
    return store.spark.createDataFrame(counts, "report string, row_count bigint")


def generate_raw_tables(
    spark: SparkSession,
    raw_dir: str,
    seed: int = generate.SEED,
    customers: int = 5000,
    products: int = 60,
    orders: int = 80000,
    duplicates: int = 80,
) -> None:
    """Generate the four raw tables and write them as CSV folders with headers.

    Orders are delivered in order-id sequence, followed by ``duplicates``
    redelivered copies of earlier orders; ``feed_seq`` records that delivery
    order and ``ingested_at`` is the order day.
    """
    base = raw_dir.rstrip("/")
    customer_df = generate.generate_customers(spark, customers, seed)
    product_df = checkpointed(generate.generate_products(spark, products, seed))
    order_df = stage_table(generate.generate_orders(product_df, orders, customers, seed), "generated-orders")
    copies = generate.noise_copies(order_df, duplicates, seed)
    feed = order_df.withColumn("feed_seq", F.col("order_id")).unionByName(
        copies.withColumn("feed_seq", F.lit(orders) + F.col("_pick_rank")).drop("_pick_rank")
    ).withColumn("ingested_at", F.col("order_date"))
    # Upstream files carry dates as text without fractions of a second.
    feed = feed.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"))
    customer_df = customer_df.withColumn("signup_date", F.date_format("signup_date", "yyyy-MM-dd"))
    inventory_df = generate.generate_inventory(product_df, seed)
    export_csv(customer_df, f"{base}/customer_master.csv")
    export_csv(product_df, f"{base}/product_catalog.csv")
    export_csv(inventory_df, f"{base}/stock_snapshot.csv")
    export_csv(feed, f"{base}/order_feed.csv")  # last, since its presence says that all are there
    drop_staged(order_df)


def run_pipeline(
    spark: SparkSession,
    raw_dir: str,
    store: TableStore,
    export_path: str,
    model_store: str,
    settings: ForestSettings = ForestSettings(),
    seed: int = generate.SEED,
    **sizes: int,
) -> DataFrame:
    """Generate raw CSV tables when the order feed is missing, then load and retrain.

    ``sizes`` are the row counts that ``generate_raw_tables`` takes. Existing raw tables are never regenerated. Returns the retrained
    forecaster's split sizes and holdout metrics.
    """
    from storelens.sources.raw import read_raw_tables

    feed_path = f"{raw_dir.rstrip('/')}/order_feed.csv"
    try:
        spark.read.option("header", True).csv(feed_path).schema
    except AnalysisException:
        generate_raw_tables(spark, raw_dir, seed, **sizes)
    raw = RawTables.from_dict(read_raw_tables(spark, raw_dir, fmt="csv"))
    return refresh_and_retrain(store, raw, export_path, model_store, settings)
