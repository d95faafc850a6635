"""Cleaning of the order feed: keep-first, parsing, validation and revenue."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import cleaning as C
from storelens.sources.raw import read_order_feed
from tests.conftest import rows

FEED = (
    "order_id long, customer_id long, product_id long, order_date string, quantity string, status string, "
    "selling_price double, unit_price string, discount_pct string, revenue double, region_hint string, "
    "ingested_at timestamp_ntz, feed_seq long"
)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def feed(spark, records):
    """Feed rows from (order_id, customer_id, product_id, date, qty, price, discount, status, seq)."""
    data = [
        (o, c, p, d, q, s, 10.0, u, disc, 999.0, None, T0 + dt.timedelta(seconds=seq), seq)
        for (o, c, p, d, q, u, disc, s, seq) in records
    ]
    return spark.createDataFrame(data, FEED)


def test_tables_without_a_sequence_clean_too(spark):
    df = spark.createDataFrame(
        [(31, 5, 8, "2024-06-30", 3, 4), (31, 5, 8, "2024-06-30", 3, 4), (32, 6, 8, "2024-07-01", 0, 4), (33, 6, 9, "2024-07-02", 1, 7)],
        "order_id long, customer_id long, product_id long, order_date string, quantity long, unit_price long",
    )
    assert sorted((r["order_id"], r["revenue"]) for r in C.clean_orders(df).collect()) == [(31, 12.0), (33, 7.0)]


def test_keep_first_happens_before_validation(spark):
    df = feed(spark, [(7, 1, 1, "2025-01-01", "-1", "10", "0", "Completed", 1), (7, 1, 1, "2025-01-01", "2", "10", "0", "Completed", 2)])
    assert C.clean_orders(df).count() == 0


def test_first_record_wins_over_later_correction(spark):
    df = feed(spark, [(7, 1, 1, "2025-01-01", "5", "10", "0", "Completed", 9), (7, 1, 1, "2025-01-01", "1", "10", "0", "Completed", 3)])
    out = C.clean_orders(df).collect()
    assert [(r["feed_seq"], r["revenue"]) for r in out] == [(3, 10.0)]


@pytest.mark.parametrize(
    "qty,date,customer",
    [("abc", "2025-01-01", 1), ("NaN", "2025-01-01", 1), ("0", "2025-01-01", 1), ("2", "2025-02-30", 1), ("2", "2025-01-01", None)],
)
def test_invalid_rows_dropped(spark, qty, date, customer):
    df = feed(spark, [(1, customer, 1, date, qty, "10", "0", "Completed", 1)])
    assert C.clean_orders(df).count() == 0


@pytest.mark.parametrize(
    "qty,price,discount,expected",
    [("2", "10", "abc", 20.0), ("2.5", "4", "0", 10.0), ("1", "0.25", "0.5", 0.12), ("1", "1.005", "0", 1.0), ("1", "10", "1.5", -5.0), (" 3 ", "2", None, 6.0)],
)
def test_revenue_rules(spark, qty, price, discount, expected):
    df = feed(spark, [(1, 1, 1, "2025-01-01", qty, price, discount, "Completed", 1)])
    assert [r["revenue"] for r in C.clean_orders(df).collect()] == [expected]


def test_status_and_region_pass_through_untouched(spark):
    df = feed(spark, [(1, 1, 1, "2025-01-01", "1", "10", "0", " completed ", 1)])
    assert C.clean_orders(df).first()["status"] == " completed "


def test_null_order_ids_form_one_group(spark):
    df = feed(spark, [(None, 1, 1, "2025-01-01", "1", "10", "0", "Completed", 1), (None, 2, 1, "2025-01-01", "1", "10", "0", "Completed", 2)])
    kept = C.dedup_keep_first(df).collect()
    assert [r["feed_seq"] for r in kept] == [1]


def test_keep_first_in_place_keeps_the_same_rows_and_moves_only_repeated_orders(spark):
    ids = [None, None, *range(500), 3, 3, 7]
    records = [(oid, 1, 1, "2025-01-01", "1", "10", "0", "Completed", 1000 - i) for i, oid in enumerate(ids)]
    df = feed(spark, [*records, records[-1]])
    kept = C.keep_first_in_place(df)
    assert kept.columns == df.columns and rows(kept) == rows(C.dedup_keep_first(df))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    wide = [line for line in plan.splitlines() if "Aggregate" in line and "min(struct" in line]
    assert len(wide) == 1 and "Union" in plan


def test_rejects_and_clean_account_for_every_row(spark, odd_dir):
    raw = read_order_feed(spark, f"{odd_dir}/order_feed.parquet")
    clean = C.clean_orders(raw)
    rejects = C.order_rejects(raw)
    assert clean.count() + rejects.count() == raw.count()
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"duplicate", "missing_key", "bad_date", "bad_quantity", "bad_price"}
    assert clean.select("feed_seq").intersect(rejects.filter(F.col("reason") != "duplicate").select("feed_seq")).count() == 0


def test_cleaning_is_idempotent(spark, sf_small):
    clean = C.clean_orders(read_order_feed(spark, f"{sf_small}/order_feed.parquet"))
    assert rows(C.clean_orders(clean)) == rows(clean)


def test_result_ignores_partitioning(spark, odd_dir):
    raw = read_order_feed(spark, f"{odd_dir}/order_feed.parquet")
    assert rows(C.clean_orders(raw.repartition(13))) == rows(C.clean_orders(raw.coalesce(1)))


def test_orphans_named_by_missing_side(spark):
    orders = spark.createDataFrame(
        [(1, 10, 100, "Completed", 5.0), (2, 99, 100, "Completed", 5.0), (3, 10, 999, "Cancelled", 5.0), (4, 99, 999, "Completed", 5.0)],
        "order_id long, customer_id long, product_id long, status string, revenue double",
    )
    catalog = spark.createDataFrame([(100,)], "product_id long")
    customers = spark.createDataFrame([(10,)], "customer_id long")
    got = rows(C.orphan_orders(orders, catalog, customers).select("order_id", "missing"), "order_id")
    assert got == [(2, "customer"), (3, "product"), (4, "both")]


def test_customers_keep_bad_signup_dates(spark):
    # Made-up customer accounts for the test.
    df = spark.createDataFrame(
        [(1, " acme", "europe", None, "2023-02-29"), (2, "Bolt", "Europe", "SMB", "2023-05-01 10:00:00")],
        "customer_id long, customer_name string, region string, segment string, signup_date string",
    )
    got = rows(C.clean_customers(df), "customer_id")
    assert got[0] == (1, " acme", "europe", None, None)
    assert got[1][4] == dt.datetime(2023, 5, 1, 10, 0, 0)
