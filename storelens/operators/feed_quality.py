"""What the order feed's bad and corrected records do to the published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.cleaning import RULE_COLUMNS, dedup_keep_first, parse_feed_fields, reject_reason, revenue_expr
from storelens.operators.kpis import is_completed

REASONS = ("duplicate", "missing_key", "bad_date", "bad_quantity", "bad_price")
USUAL_DAYS = 28


def order_corrections(feed: DataFrame) -> DataFrame:
    """Orders re-sent under a new sequence number, and the revenue their last record would give.

    The first record decides an order, so published_revenue is what counts now;
    corrected_revenue is what the last record would count for. Either is 0 where
    the record fails cleaning or is not completed. Every record is priced before
    the one aggregate by order.
    """
    typed = parse_feed_fields(feed.where("order_id is not null").select(*RULE_COLUMNS, "status"))
    revenue = revenue_expr(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    counted = F.when(reject_reason().isNull() & is_completed(), revenue).otherwise(F.lit(0.0))
    record = F.struct("feed_seq", "status", counted.alias("revenue"))
    orders = typed.groupBy("order_id").agg(
        F.count_distinct("feed_seq").alias("records"), F.min(record).alias("first"), F.max(record).alias("last")
    )
    return orders.where("records > 1").select(
        "order_id",
        "records",
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        F.col("first.revenue").alias("published_revenue"),
        F.col("last.revenue").alias("corrected_revenue"),
    )


def feed_quality_alerts(feed: DataFrame) -> DataFrame:
    """Share of bad records per delivery day and reject reason, with an alert above the usual.

    The usual share is that of the 28 calendar days before, and the alert's
    limit lies three standard errors above it. All records but an order's first
    are duplicates, so these are the day's records less its first records; no
    join of the feed to itself is needed.
    """
    day = F.to_date("ingested_at").alias("day")
    records = feed.groupBy(day).agg(F.count("*").alias("records"))
    firsts = parse_feed_fields(dedup_keep_first(feed.select(*RULE_COLUMNS, "ingested_at")))
    judged = (
        firsts.select(day, reject_reason().alias("reason"))
        .groupBy("day")
        .agg(F.count("*").alias("firsts"), *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS[1:]])
    )
    days = records.join(judged, "day", "left").na.fill(0).withColumn("duplicate", F.col("records") - F.col("firsts"))
    reasons = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("failed")) for r in REASONS]))
    rows = days.select("day", "records", reasons.alias("r")).select("day", "r.reason", "records", "r.failed")

    before = Window.partitionBy("reason").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    usual = F.col("usual_share")
    limit = usual + 3 * F.sqrt(usual * (1 - usual) / F.col("records"))
    return (
        rows.withColumn("failed_share", F.col("failed") / F.col("records"))
        .withColumn("usual_share", F.sum("failed").over(before) / F.sum("records").over(before))
        .withColumn("alert", F.coalesce(F.col("failed_share") > limit, F.lit(False)))
    )
