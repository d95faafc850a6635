"""Daily revenue series and forecasting features.

Every operator takes ``keys``: an empty tuple gives the single business-wide
series; ("category",) or ("product_id",) give one series per key, all
processed together. NULL key values form their own series.

Series rows are days, so a series is bounded by the calendar span of the
data (a few thousand rows per key), not by the number of orders. Windows
are partitioned by the series key; the unkeyed series is one calendar's
worth of rows after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import cents_to_money, to_cents
from storelens.operators.kpis import completed_orders

LAGS = (1, 7, 14, 28)
FEATURES = ["lag_1", "lag_7", "lag_14", "lag_28", "dow", "dayofyear"]
MIN_TRAINING_DAYS = 60
WARMUP_DAYS = max(LAGS)
TRAIN_FRACTION = 0.8


class SeriesTooShortError(ValueError):
    """Raised when a series has fewer days than an operation needs."""


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition matching equal values and NULL with NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def daily_revenue(orders: DataFrame, keys: Sequence[str] = (), with_units: bool = False) -> DataFrame:
    """Completed revenue (exact cents) per calendar day with sales, per key."""
    aggs = [F.sum(to_cents(F.col("revenue"))).alias("_cents")]
    if with_units:
        aggs.append(F.sum(F.col("quantity").cast("double")).alias("units"))
    daily = completed_orders(orders).groupBy(*keys, F.to_date("order_date").alias("date")).agg(*aggs)
    cols = [*keys, "date", cents_to_money(F.col("_cents")).alias("revenue")]
    if with_units:
        cols.append(F.col("units").cast("double").alias("units"))
    return daily.select(*cols)


def fill_daily_gaps(daily: DataFrame, keys: Sequence[str] = (), value_cols: Sequence[str] = ("revenue",)) -> DataFrame:
    """Reindex each series onto every day from its first to its last day.

    Missing days get 0.0 in every value column. The calendar spine is built
    from per-series first and last days (one small aggregate), exploded in
    place, and left-joined on (keys, date), a key that spreads evenly.
    """
    spans = daily.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    if keys:
        # One small row per series explodes into a row per day: spread the
        # rows over the cluster first, since adaptive execution would pack
        # this small input (and so the whole explosion) into a few tasks.
        spans = spans.repartition(daily.sparkSession.sparkContext.defaultParallelism, *keys)
    spine = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    values = daily.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("date").alias("_d"), *value_cols)
    cond = F.col("date") == F.col("_d")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = spine.join(values, cond, "left")
    return joined.select(
        *keys,
        "date",
        *[F.coalesce(F.col(v), F.lit(0.0)).cast("double").alias(v) for v in value_cols],
    )


def daily_series(orders: DataFrame, keys: Sequence[str] = (), with_units: bool = False) -> DataFrame:
    """Gap-free daily completed revenue per series, zero on days without sales."""
    daily = daily_revenue(orders, keys, with_units)
    values = ("revenue", "units") if with_units else ("revenue",)
    return fill_daily_gaps(daily, keys, values)


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")


def lag_calendar_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue 1, 7, 14 and 28 days earlier, weekday (0 = Monday) and day of year.

    The series is gap-free, so a lag of k rows is a lag of k calendar days;
    lags never cross from one series into another.
    """
    w = _series_window(keys)
    out = series
    for k in LAGS:
        out = out.withColumn(f"lag_{k}", F.lag("revenue", k).over(w).cast("double"))
    return out.withColumn("dow", F.weekday("date").cast("int")).withColumn(
        "dayofyear", F.dayofyear("date").cast("int")
    ).select(*keys, "date", "revenue", *[f"lag_{k}" for k in LAGS], "dow", "dayofyear")


def with_split(
    features: DataFrame,
    keys: Sequence[str] = (),
    min_days: int = MIN_TRAINING_DAYS,
    warmup: int = WARMUP_DAYS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``: 'train' for the first share of a series' lagged rows, 'test' after.

    A series of n days has n - warmup rows with every lag present; the first
    floor(train_fraction * (n - warmup)) are train. Warm-up rows and every row
    of a series shorter than ``min_days`` get NULL.
    """
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ordered = _series_window(keys)
    n = F.count(F.lit(1)).over(whole)
    position = F.row_number().over(ordered) - F.lit(warmup)
    train_rows = F.floor(F.lit(train_fraction) * (n - F.lit(warmup)))
    split = (
        F.when((n < F.lit(min_days)) | (position < 1), F.lit(None).cast("string"))
        .when(position <= train_rows, F.lit("train"))
        .otherwise(F.lit("test"))
    )
    return features.withColumn("split", split)


def require_days(series: DataFrame, minimum: int, purpose: str) -> int:
    """Count the days of an unkeyed series and fail when there are too few."""
    n = series.count()
    if n < minimum:
        raise SeriesTooShortError(f"{purpose} needs at least {minimum} daily observations, found {n}")
    return n


def chronological_split(series: DataFrame, min_days: int = MIN_TRAINING_DAYS) -> DataFrame:
    """Feature rows of the business-wide series with their train/test split.

    Fails with SeriesTooShortError when the series has fewer than ``min_days``
    days. Warm-up rows are dropped; every train date precedes every test date.
    """
    require_days(series, min_days, "A chronological split")
    split = with_split(lag_calendar_features(series), (), min_days)
    return split.filter(F.col("split").isNotNull()).orderBy("date")


def keyed_split_features(series: DataFrame, keys: Sequence[str], min_days: int = MIN_TRAINING_DAYS) -> DataFrame:
    """Lag and calendar features with the chronological split for every series."""
    return with_split(lag_calendar_features(series, keys), keys, min_days)
