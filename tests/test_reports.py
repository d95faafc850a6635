"""Report tables built on KPIs, anomalies and forecasts."""

import datetime as dt

from storelens.operators import reports as R

MONTHLY = "month string, revenue double, units double, orders long, customers long, avg_order_value double, mom_growth_pct double"


def test_peak_month_tie_goes_to_earlier(spark):
    m = spark.createDataFrame([("2025-01", 10.0, 1.0, 1, 1, 10.0, None), ("2025-02", 10.0, 1.0, 1, 1, 10.0, 0.0)], MONTHLY)
    assert R.peak_month(m).first()["month"] == "2025-01"
    assert R.latest_month(m).first()["month"] == "2025-02"


def test_recent_anomalies_keeps_last_twenty_oldest_first(spark):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 1.0, True, -0.1) for i in range(25)]
    rows += [(dt.date(2025, 3, 1), 1.0, False, 0.1)]
    df = spark.createDataFrame(rows, "date date, revenue double, anomaly boolean, anomaly_score double")
    got = [r["date"] for r in R.recent_anomalies(df).collect()]
    assert got == [(dt.date(2025, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(5, 25)]


def test_growth_text(spark):
    df = spark.createDataFrame([(3.14,), (-3.14,), (0.0,), (None,), (3.25,), (-0.04,)], "mom_growth_pct double")
    assert [r[0] for r in df.select(R.growth_text()).collect()] == ["+3.1%", "-3.1%", "+0.0%", "not available", "+3.2%", "-0.0%"]


def test_executive_summary_rows(spark):
    empty = spark.createDataFrame([], MONTHLY)
    anomalies = spark.createDataFrame([(dt.date(2025, 1, 1), 1.0, True, -0.1)], "date date, revenue double, anomaly boolean, anomaly_score double")
    forecast = spark.createDataFrame([(dt.date(2025, 2, 1), 2.5), (dt.date(2025, 2, 2), 0.5)], "date date, forecast_revenue double")
    assert R.executive_summary(empty, anomalies, forecast).count() == 0
    m = spark.createDataFrame([("2025-01", 10.0, 1.0, 3, 1, 10.0, None), ("2025-02", 5.0, 1.0, 2, 1, 5.0, -50.0)], MONTHLY)
    row = R.executive_summary(m, anomalies, forecast).first()
    assert (row["peak_month"], row["latest_month"], row["latest_orders"], row["growth_text"]) == ("2025-01", "2025-02", 2, "-50.0%")
    assert (row["anomaly_count"], row["forecast_total"]) == (1, 3.0)


def test_revenue_mix_shares(spark):
    seg = spark.createDataFrame([("A", 3.0), ("B", 1.0), ("C", 0.0)], "segment string, revenue double")
    assert {r["segment"]: r["share"] for r in R.revenue_mix(seg).collect()} == {"A": 0.75, "B": 0.25, "C": 0.0}
    zero = spark.createDataFrame([("A", 0.0)], "segment string, revenue double")
    assert R.revenue_mix(zero).first()["share"] is None


def test_forecast_table_formats(spark):
    f = spark.createDataFrame([(dt.date(2025, 2, 2), 1.005), (dt.date(2025, 2, 1), 2.125)], "date date, forecast_revenue double")
    assert [tuple(r) for r in R.forecast_table(f).collect()] == [("2025-02-01", 2.12), ("2025-02-02", 1.0)]
