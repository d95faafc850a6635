"""KPIs over clean orders, with edge cases."""

import datetime as dt

from storelens.operators import kpis as K
from tests.conftest import rows

ORDERS = "order_id long, customer_id long, product_id long, order_date timestamp_ntz, revenue double, quantity double, status string"


def orders(spark, records):
    return spark.createDataFrame(records, ORDERS)


def day(y, m, d):
    return dt.datetime(y, m, d)


def test_headline_counts_completed_orders_only(spark):
    statuses = ["Completed", "Returned", "Completed", "completed", None, "Completed"]
    df = orders(spark, [(i, i % 2, 7, day(2024, 5, 1 + i), 12.5 * (i + 1), 1.0, s) for i, s in enumerate(statuses)])
    row = K.headline_metrics(df).first()
    assert (row["revenue"], row["orders"], row["customers"], row["avg_order_value"]) == (125.0, 3, 2, 125.0 / 3)
    assert K.headline_metrics(df.limit(0)).first().asDict() == {"revenue": 0.0, "orders": 0, "customers": 0, "avg_order_value": 0.0}


def test_months_have_their_own_averages(spark):
    df = orders(
        spark,
        [
            (11, 4, 7, day(2024, 2, 3), 10.01, 1.0, "Completed"),
            (12, 4, 7, day(2024, 2, 29), 20.02, 2.5, "Completed"),
            (13, 5, 8, day(2024, 2, 29), 0.06, 1.0, "Completed"),
            (14, 5, 8, day(2024, 3, 1), 60.18, 4.0, "Completed"),
        ],
    )
    assert rows(K.monthly_kpis(df)) == [("2024-02", 30.09, 4.5, 3, 2, 10.03, None), ("2024-03", 60.18, 4.0, 1, 1, 60.18, 100.0)]


def test_top_products_limits(spark):
    names = ["Lamp", "Desk", "Chair"]
    catalog = spark.createDataFrame([(i, n, "Home") for i, n in enumerate(names)], "product_id long, product_name string, category string")
    df = orders(spark, [(i, 1, i % 3, day(2024, 1, 1), 5.0 * (i % 3 + 1), 1.0, "Completed") for i in range(6)])
    assert [r["product_name"] for r in K.top_products(df, catalog, limit=2).collect()] == ["Chair", "Desk"]
    assert [K.top_products(df, catalog, limit=n).count() for n in (0, -1)] == [0, 3]


def test_an_absurd_quantity_breaks_no_figure(spark):
    df = orders(
        spark,
        [(1, 1, 1, day(2024, 1, 1), 1e22, 1e20, "Completed"), (2, 2, 2, day(2024, 2, 1), 0.1, 1.0, "Completed"), (3, 2, 2, day(2024, 2, 2), 0.2, 1.0, "Completed")],
    )
    assert K.headline_metrics(df).first()["revenue"] == 1e22
    assert [r["revenue"] for r in K.monthly_kpis(df).collect()] == [1e22, 0.3]


def test_totals_copy_no_rows(spark):
    df = orders(spark, [(1, 1, 1, day(2024, 1, 1), 1.0, 1.0, "Completed")])
    for result in (K.headline_metrics(df), K.monthly_kpis(df)):
        assert "Expand" not in result._jdf.queryExecution().executedPlan().toString()


def test_growth_skips_months_without_sales(spark):
    df = orders(spark, [(1, 1, 1, day(2025, 1, 5), 100.0, 1.0, "Completed"), (2, 1, 1, day(2025, 3, 5), 150.0, 1.0, "Completed")])
    got = rows(K.mom_growth(df), "month")
    assert got == [("2025-01", 100.0, None, None), ("2025-03", 150.0, "2025-01", 50.0)]


def test_growth_after_zero_month_is_null(spark):
    df = orders(spark, [(1, 1, 1, day(2025, 1, 5), 0.0, 1.0, "Completed"), (2, 1, 1, day(2025, 2, 5), 10.0, 1.0, "Completed")])
    assert [r["mom_growth_pct"] for r in K.monthly_kpis(df).collect()] == [None, None]


def test_products_sharing_a_name_stay_apart_and_orphans_drop(spark):
    catalog = spark.createDataFrame([(1, "Same", "X"), (2, "Same", "X")], "product_id long, product_name string, category string")
    df = orders(
        spark,
        [(1, 1, 1, day(2025, 1, 1), 10.0, 1.0, "Completed"), (2, 1, 2, day(2025, 1, 1), 20.0, 1.0, "Completed"), (3, 1, 9, day(2025, 1, 1), 99.0, 1.0, "Completed")],
    )
    assert rows(K.top_products(df, catalog), "revenue") == [("Same", "X", 10.0, 1.0), ("Same", "X", 20.0, 1.0)]


def test_segment_counts_customers_without_sales(spark):
    customers = spark.createDataFrame([(1, "SMB"), (2, "Consumer"), (3, None)], "customer_id long, segment string")
    df = orders(spark, [(1, 1, 1, day(2025, 1, 1), 50.0, 1.0, "Cancelled"), (2, 2, 1, day(2025, 1, 1), 10.0, 1.0, "Completed")])
    got = rows(K.customer_segments(df, customers))
    assert got == sorted([("Consumer", 1, 10.0), ("SMB", 1, 0.0), (None, 1, 0.0)], key=repr)


def test_inventory_risk_edges(spark):
    stock = spark.createDataFrame(
        [(1, 50, 50, 3, "equal"), (2, None, 10, 3, "unknown"), (3, -5, 10, None, "oversold"), (4, 90, 10, 3, "fine")],
        "product_id long, current_stock long, reorder_point long, lead_time_days long, product_name string",
    )
    got = [(r["product_name"], r["risk_status"]) for r in K.inventory_risk(stock).collect()]
    assert got == [("unknown", "Healthy"), ("oversold", "At Risk"), ("equal", "At Risk"), ("fine", "Healthy")]


def test_headline_zeros_without_completed_orders(spark):
    empty = orders(spark, [])
    lower = orders(spark, [(1, 1, 1, day(2025, 1, 1), 10.0, 1.0, "completed")])
    for df in (empty, lower):
        row = K.headline_metrics(df).first()
        assert (row["revenue"], row["orders"], row["customers"], row["avg_order_value"]) == (0.0, 0, 0, 0.0)


def test_revenue_laws_agree(spark, sf_small):
    from storelens.operators.cleaning import clean_orders
    from storelens.operators.timeseries import daily_series
    from storelens.sources.raw import read_order_feed

    clean = clean_orders(read_order_feed(spark, f"{sf_small}/order_feed.parquet")).cache()
    headline = K.headline_metrics(clean).first()["revenue"]
    monthly = sum(r["revenue"] for r in K.monthly_kpis(clean).collect())
    daily = sum(r["revenue"] for r in daily_series(clean).collect())
    assert round(monthly, 2) == round(headline, 2) == round(daily, 2)


def test_approximate_counts_within_five_percent(spark, sf_small):
    from storelens.operators.cleaning import clean_orders
    from storelens.sources.raw import read_order_feed

    clean = clean_orders(read_order_feed(spark, f"{sf_small}/order_feed.parquet"))
    exact = {r["month"]: r for r in K.monthly_kpis(clean).collect()}
    for r in K.monthly_kpis_approx(clean).collect():
        e = exact[r["month"]]
        assert r["revenue"] == e["revenue"]
        assert abs(r["orders"] - e["orders"]) <= 0.05 * e["orders"]
        assert abs(r["customers"] - e["customers"]) <= 0.05 * e["customers"]


def test_lifetime_value_starts_at_signup(spark):
    accounts = [(1, "2024-03-15"), (2, "2024-02-30"), (3, "2024-01-01"), (4, None)]
    customers = spark.createDataFrame(
        [(i, None, None, None, signup) for i, signup in accounts],
        "customer_id long, customer_name string, region string, segment string, signup_date string",
    )
    sales = [(1, day(2024, 1, 9), 5.0), (1, day(2024, 3, 1), 0.1), (1, day(2024, 3, 20), 0.2), (1, day(2025, 3, 1), 7.0), (2, day(2024, 1, 1), 3.0), (2, day(2024, 5, 1), 4.0), (9, day(2024, 5, 1), 4.0)]
    df = orders(spark, [(i, c, 1, d, r, 1.0, "Completed") for i, (c, d, r) in enumerate(sales)] + [(99, 3, 1, day(2024, 1, 5), 8.0, 1.0, "Returned")])
    assert rows(K.customer_lifetime_value(df, customers), "customer_id", "months_since_signup") == [
        (1, "2024-03", -2, 5.0, None),
        (1, "2024-03", 0, 0.3, 0.3),
        (1, "2024-03", 12, 7.0, 7.3),
        (2, None, None, 7.0, None),
        (3, "2024-01", 0, 0.0, 0.0),
        (4, None, None, 0.0, None),
    ]


def test_lifetime_value_adds_up_to_customer_revenue(spark, sf_small):
    from storelens.plans import jobs

    lifetime = jobs.customer_lifetime_value(spark, sf_small).groupBy("customer_id").agg({"revenue": "sum"})
    totals = jobs.customer_revenue(spark, sf_small).select("customer_id", "revenue")
    assert {c: round(r, 2) for c, r in rows(lifetime)} == dict(rows(totals))
