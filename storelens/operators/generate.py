"""Synthetic e-commerce tables, generated as distributed Spark jobs.

Every random draw hashes (seed, stream, row id), so the same parameters give
the same rows on any cluster layout, and rows are generated in parallel from
``spark.range`` without a driver-side random stream.

Distributions (value: probability):

- region: North America 0.36, Europe 0.24, Asia Pacific 0.28, Latin America 0.12
- segment: Consumer 0.58, SMB 0.30, Enterprise 0.12
- category: Software 0.35, Hardware 0.25, Services 0.20, Accessories 0.20
- status: Completed 0.6, Cancelled 0.2, Returned 0.2
- discount_pct: 0 0.38, 0.05 0.25, 0.10 0.20, 0.15 0.12, 0.20 0.05
- quantity: Poisson(2.2) + 1
- unit_price: list price x Normal(1, 0.035) clipped to [0.85, 1.15], in cents
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.money import round_half_even
from storelens.functions.random import poisson, standard_normal, uniform, uniform_int, weighted_choice
from storelens.operators.cleaning import revenue_expr

SEED = 42
ORDER_START = "2024-01-01"
ORDER_DAYS = 730
SIGNUP_START = "2023-01-01"
SIGNUP_DAYS = 1000

REGIONS = (["North America", "Europe", "Asia Pacific", "Latin America"], [0.36, 0.24, 0.28, 0.12])
SEGMENTS = (["Consumer", "SMB", "Enterprise"], [0.58, 0.30, 0.12])
CATEGORIES = (["Software", "Hardware", "Services", "Accessories"], [0.35, 0.25, 0.20, 0.20])
STATUSES = (["Completed", "Cancelled", "Returned"], [0.6, 0.2, 0.2])
DISCOUNTS = ([0.0, 0.05, 0.10, 0.15, 0.20], [0.38, 0.25, 0.20, 0.12, 0.05])
QUANTITY_MEAN = 2.2
PRICE_JITTER_SD = 0.035
PRICE_JITTER_CLIP = (0.85, 1.15)


def generate_customers(spark: SparkSession, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Customer accounts 1..n with padded names, weighted region and segment."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    cid = F.col("customer_id")
    return ids.select(
        cid,
        F.format_string("Customer %05d", cid).alias("customer_name"),
        weighted_choice(uniform(seed, "region", cid), *REGIONS).alias("region"),
        weighted_choice(uniform(seed, "segment", cid), *SEGMENTS).alias("segment"),
        F.date_add(F.lit(SIGNUP_START).cast("date"), uniform_int(uniform(seed, "signup", cid), 0, SIGNUP_DAYS).cast("int"))
        .cast("timestamp_ntz")
        .alias("signup_date"),
    )


def generate_products(spark: SparkSession, n: int = 60, seed: int = SEED) -> DataFrame:
    """Products 1..n: weighted category, cost uniform on [8, 180), price cost x [1.35, 2.60)."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    pid = F.col("product_id")
    cost = round_half_even(F.lit(8.0) + uniform(seed, "cost", pid) * F.lit(172.0), 2)
    markup = F.lit(1.35) + uniform(seed, "markup", pid) * F.lit(1.25)
    return ids.select(
        pid,
        F.format_string("Product %03d", pid).alias("product_name"),
        weighted_choice(uniform(seed, "category", pid), *CATEGORIES).alias("category"),
        cost.alias("cost"),
    ).withColumn("selling_price", round_half_even(F.col("cost") * markup, 2))


def generate_orders(
    catalog: DataFrame, n: int = 80000, customers: int = 5000, seed: int = SEED
) -> DataFrame:
    """n synthetic orders against the catalog's products.

    Customers, products and days are uniform; quantity is Poisson(2.2) + 1;
    status and discount are weighted; the unit price jitters the catalog
    price; revenue follows the cleaning formula; region_hint is NULL.
    """
    spark = catalog.sparkSession
    products = catalog.select("product_id", "selling_price")
    indexed = products.withColumn("_slot", F.row_number().over(Window.orderBy("product_id")) - 1)
    n_products = indexed.count()
    if n_products == 0:
        raise ValueError("The catalog has no products to order")

    oid = F.col("order_id")
    orders = spark.range(1, n + 1).withColumnRenamed("id", "order_id").select(
        oid,
        uniform_int(uniform(seed, "customer", oid), 1, customers + 1).alias("customer_id"),
        uniform_int(uniform(seed, "product", oid), 0, n_products).alias("_slot"),
        F.date_add(F.lit(ORDER_START).cast("date"), uniform_int(uniform(seed, "day", oid), 0, ORDER_DAYS).cast("int"))
        .cast("timestamp_ntz")
        .alias("order_date"),
        (poisson(uniform(seed, "quantity", oid), QUANTITY_MEAN) + F.lit(1)).alias("quantity"),
        weighted_choice(uniform(seed, "status", oid), *STATUSES).alias("status"),
        standard_normal(uniform(seed, "price_u1", oid), uniform(seed, "price_u2", oid)).alias("_z"),
        weighted_choice(uniform(seed, "discount", oid), *DISCOUNTS).cast("double").alias("discount_pct"),
    )
    low, high = PRICE_JITTER_CLIP
    jitter = F.least(F.greatest(F.lit(1.0) + F.lit(PRICE_JITTER_SD) * F.col("_z"), F.lit(low)), F.lit(high))
    priced = orders.join(indexed, "_slot", "inner").withColumn(
        "unit_price", round_half_even(F.col("selling_price") * jitter, 2)
    )
    return priced.select(
        "order_id",
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("product_id").cast("long").alias("product_id"),
        "order_date",
        F.col("quantity").cast("long").alias("quantity"),
        "status",
        F.col("selling_price").cast("double").alias("selling_price"),
        "unit_price",
        "discount_pct",
        revenue_expr(F.col("quantity").cast("double"), F.col("unit_price"), F.col("discount_pct")).alias("revenue"),
        F.lit(None).cast("string").alias("region_hint"),
    )


def noise_copies(orders: DataFrame, k: int = 80, seed: int = SEED, key: str = "order_id") -> DataFrame:
    """Copies of k distinct rows chosen uniformly by a seeded hash, with their draw order.

    The choice is a global top-k over hashed keys, so only k candidates per
    partition travel, and it does not depend on partitioning. ``_pick_rank``
    (1..k) is the order of the draw.
    """
    identity = [F.col(key)] + ([F.col("feed_seq")] if "feed_seq" in orders.columns else [])
    picked = orders.withColumn("_pick", uniform(seed, "noise", *identity)).orderBy("_pick", key).limit(int(k))
    ranked = picked.withColumn("_pick_rank", F.row_number().over(Window.orderBy("_pick", key)))
    return ranked.drop("_pick")


def inject_noise(orders: DataFrame, k: int = 80, seed: int = SEED, key: str = "order_id") -> DataFrame:
    """Append copies of k distinct rows, chosen uniformly by a seeded hash.

    Every input row appears once plus the k copies; region_hint is NULL on
    every output row.
    """
    base = orders.withColumn("region_hint", F.lit(None).cast("string"))
    return base.unionByName(noise_copies(base, k, seed, key).drop("_pick_rank"))


def generate_inventory(catalog: DataFrame, seed: int = SEED) -> DataFrame:
    """One stock row per catalog product with uniform stock, reorder point and lead time."""
    pid = F.col("product_id")
    return catalog.select(
        pid,
        uniform_int(uniform(seed, "stock", pid), 20, 1000).alias("current_stock"),
        uniform_int(uniform(seed, "reorder", pid), 50, 300).alias("reorder_point"),
        uniform_int(uniform(seed, "lead_time", pid), 3, 21).alias("lead_time_days"),
        "product_name",
    )
