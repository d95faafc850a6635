"""Daily series, lag features and the chronological split."""

import datetime as dt

import pytest

from storelens.operators import timeseries as TS
from tests.conftest import rows


def series(spark, n, start=dt.date(2025, 1, 1), key=None):
    data = [((key,) if key is not None else ()) + (start + dt.timedelta(days=i), float(i)) for i in range(n)]
    schema = ("k string, " if key is not None else "") + "date date, revenue double"
    return spark.createDataFrame(data, schema)


def test_gaps_filled_with_zero(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 1, 1, 9), 10.0, 1.0, "Completed"), (2, 1, dt.datetime(2025, 1, 4, 23, 59), 5.0, 1.0, "Completed")],
        "order_id long, customer_id long, order_date timestamp_ntz, revenue double, quantity double, status string",
    )
    got = rows(TS.daily_series(df), "date")
    assert got == [(dt.date(2025, 1, d), v) for d, v in [(1, 10.0), (2, 0.0), (3, 0.0), (4, 5.0)]]


def test_calendar_features(spark):
    got = TS.lag_calendar_features(series(spark, 10, dt.date(2025, 1, 1))).filter("date = date'2025-01-06'").first()
    assert (got["dow"], got["dayofyear"], got["lag_1"], got["lag_7"]) == (0, 6, 4.0, None)


def test_split_refuses_short_series(spark):
    with pytest.raises(TS.SeriesTooShortError):
        TS.chronological_split(series(spark, 59))


def test_split_sizes_and_order(spark):
    split = TS.chronological_split(series(spark, 60)).collect()
    train = [r["date"] for r in split if r["split"] == "train"]
    test = [r["date"] for r in split if r["split"] == "test"]
    assert (len(train), len(test)) == (25, 7)
    assert max(train) < min(test)


def test_keyed_lags_never_cross_series(spark):
    a = series(spark, 70, key="a")
    b = series(spark, 40, dt.date(2025, 1, 20), key="b")
    feats = TS.keyed_split_features(a.unionByName(b), ("k",))
    first_b = feats.filter("k = 'b'").orderBy("date").first()
    assert first_b["lag_1"] is None
    splits = {r["k"]: r["n"] for r in feats.filter("split is not null").groupBy("k").count().withColumnRenamed("count", "n").collect()}
    assert splits == {"a": 42}
