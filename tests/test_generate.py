"""Synthetic generators: distributions, determinism and noise counts."""

import datetime as dt
import math

from pyspark.sql import functions as F

from storelens.operators import generate as G
from storelens.plans import etl
from storelens.session import checkpointed
from storelens.sources.raw import read_raw_tables
from tests.conftest import rows


def _catalog(spark, n=50):
    return G.generate_products(spark, n).select("product_id", "product_name", "category", "cost", "selling_price")


def _within(observed, expected, se):
    return abs(observed - expected) <= 4 * se


def test_orders_follow_their_distributions(spark):
    n = 20000
    orders = G.generate_orders(_catalog(spark), n=n, customers=500).cache()
    stats = orders.agg(
        F.count("*").alias("n"),
        F.avg("quantity").alias("q"),
        F.avg((F.col("status") == "Completed").cast("double")).alias("completed"),
        F.avg((F.col("discount_pct") == 0.0).cast("double")).alias("no_discount"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.min("customer_id").alias("cmin"),
        F.max("customer_id").alias("cmax"),
        F.max(F.abs(F.col("unit_price") / F.col("selling_price") - 1)).alias("jitter"),
    ).first()
    assert stats["n"] == n
    assert _within(stats["q"], 3.2, math.sqrt(2.2 / n))
    assert _within(stats["completed"], 0.6, math.sqrt(0.24 / n))
    assert _within(stats["no_discount"], 0.38, math.sqrt(0.38 * 0.62 / n))
    assert stats["first"] == dt.datetime(2024, 1, 1) and stats["last"] <= dt.datetime(2025, 12, 30)
    assert (stats["cmin"], stats["cmax"]) == (1, 500)
    assert stats["jitter"] <= 0.151


def test_generation_ignores_partitioning(spark):
    catalog = _catalog(spark)
    a = G.generate_orders(catalog.repartition(7), n=500)
    b = G.generate_orders(catalog.coalesce(1), n=500)
    assert rows(a) == rows(b)


def test_inventory_ranges(spark):
    inv = G.generate_inventory(_catalog(spark, 2000)).cache()
    s = inv.agg(F.avg("current_stock"), F.min("current_stock"), F.max("current_stock"), F.min("reorder_point"), F.max("reorder_point"), F.min("lead_time_days"), F.max("lead_time_days")).first()
    assert _within(s[0], 509.5, math.sqrt((980**2 - 1) / 12 / 2000))
    assert s[1] >= 20 and s[2] <= 999 and s[3] >= 50 and s[4] <= 299 and s[5] >= 3 and s[6] <= 20


def test_noise_adds_exactly_k_copies(spark):
    base = G.generate_orders(_catalog(spark), n=1000)
    noisy = G.inject_noise(base, k=80)
    assert noisy.count() == 1080
    twice = noisy.groupBy("order_id").count().filter("count = 2").count()
    assert twice == 80
    assert noisy.filter(F.col("region_hint").isNotNull()).count() == 0
    assert rows(noisy.dropDuplicates()) == rows(base.withColumn("region_hint", F.lit(None).cast("string")))


def test_generated_orders_are_not_checkpointed(spark, scratch, monkeypatch):
    sizes = []
    monkeypatch.setattr(etl, "checkpointed", lambda df: sizes.append(df.count()) or checkpointed(df))
    etl.generate_raw_tables(spark, scratch, customers=20, products=5, orders=300, duplicates=10)
    assert sizes == [5]
    assert read_raw_tables(spark, scratch, fmt="csv")["order_feed"].count() == 310
