"""Structured Streaming versions of order cleaning and revenue aggregation.

The raw feed arrives as a stream in delivery order. Three checkpointed
queries build on one another:

1. ``start_clean_orders``: each micro-batch is merged into the published orders
   of a table store by the first-record rule: within the batch, the smallest
   ``feed_seq`` per order id; against history, order ids already decided are
   skipped. Its new valid orders become one part of the table, which appears
   at once and whole, and a commit names the part, the ids decided and the
   micro-batch. Spark's checkpoint replays a micro-batch that did not finish:
   a part already in place is kept, so a stop at any point shows no order
   twice, neither in the table nor to a stream that follows it. All of it runs
   as Spark batch operators on the micro-batch (no per-key Python), so the cost
   of a micro-batch is its own records plus one look through the decided ids.
2. ``start_daily_revenue``: reads the clean orders as a stream and keeps a
   running per-day sum and count in Spark's state store. Late records update
   their day; there is no watermark, because the state is one row per
   calendar day.
3. ``start_monthly_kpis``: two aggregations over the clean-order stream, each
   with checkpointed state: per-month totals (revenue, units, orders; every
   clean order arrives once, so a row count is a distinct order count), and
   per-month distinct customers from a streaming deduplication of (month,
   customer) pairs, which stays exact across micro-batches. Reading joins the
   two small month tables and derives averages and growth.

The aggregating queries write their whole (small, calendar-bounded) result
table on every micro-batch, replacing the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.money import cents_to_money, round_half_even, to_cents
from storelens.operators.kpis import is_completed, order_month, with_growth
from storelens.plans.incremental import IncrementalOrderLoad
from storelens.sources.published import CLEAN_ORDERS_SCHEMA, ORDERS, TableStore, read_published_orders
from storelens.sources.raw import ORDER_FEED_SCHEMA, conform


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw order feed as a stream of Parquet files, oldest file first.

    ``path`` is a folder that upstream keeps adding files to, or a single
    file (read through a one-file glob, since the file source lists folders).
    """
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


class _ApplyMicroBatch:
    """foreachBatch handler: one insert-only commit per micro-batch."""

    def __init__(self, state_root: str):
        self.state_root = state_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        loader = IncrementalOrderLoad(TableStore(batch.sparkSession, self.state_root))
        loader.apply_micro_batch(conform(batch, ORDER_FEED_SCHEMA), int(batch_id))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_clean_orders(feed: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean the feed stream into ``state_root``; each valid order is appended once."""
    writer = feed.writeStream.foreachBatch(_ApplyMicroBatch(state_root)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_clean_sink(spark: SparkSession, state_root: str) -> DataFrame:
    """The clean orders of every applied micro-batch."""
    return read_published_orders(TableStore(spark, state_root))


def read_clean_stream(spark: SparkSession, state_root: str) -> DataFrame:
    """The clean orders as a stream: the files of each micro-batch, once."""
    return spark.readStream.schema(CLEAN_ORDERS_SCHEMA).parquet(f"{state_root}/{ORDERS}/part=batch-*/*/*.parquet")


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start_complete(result: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(path))
    )
    return _trigger(writer, available_now).start()


def start_daily_revenue(clean: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Completed revenue and order count per order day, kept in checkpointed state."""
    daily = (
        clean.filter(is_completed())
        .groupBy(F.to_date("order_date").alias("date"))
        .agg(F.sum(to_cents(F.col("revenue"))).alias("_cents"), F.count(F.lit(1)).alias("orders"))
    )
    return _start_complete(daily, result, checkpoint, available_now)


def read_daily_revenue(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).select(
        "date", cents_to_money(F.col("_cents")).alias("revenue"), F.col("orders").cast("long").alias("orders")
    ).orderBy("date")


def start_monthly_kpis(
    clean: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Monthly totals and exact distinct customers, as two checkpointed aggregations."""
    sales = clean.filter(is_completed()).select(
        order_month().alias("month"), "customer_id", "quantity", to_cents(F.col("revenue")).alias("_cents")
    )
    totals = sales.groupBy("month").agg(
        F.sum("_cents").alias("_cents"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("orders")
    )
    buyers = sales.select("month", "customer_id").dropDuplicates(["month", "customer_id"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return (
        _start_complete(totals, f"{result}/totals", f"{checkpoint}/totals", available_now),
        _start_complete(buyers, f"{result}/customers", f"{checkpoint}/customers", available_now),
    )


def read_monthly_kpis(spark: SparkSession, result: str) -> DataFrame:
    """The streamed monthly totals with distinct customers, average order value and growth."""
    totals = spark.read.parquet(f"{result}/totals")
    buyers = spark.read.parquet(f"{result}/customers")
    base = totals.join(buyers, "month", "left").select(
        "month",
        cents_to_money(F.col("_cents")).alias("revenue"),
        F.col("units").cast("double").alias("units"),
        F.col("orders").cast("long").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    ).withColumn("avg_order_value", round_half_even(F.col("revenue") / F.col("orders"), 2))
    return with_growth(base).select(
        "month", "revenue", "units", "orders", "customers", "avg_order_value", "mom_growth_pct"
    ).orderBy("month")
