"""Forecaster training, storage and recursive forecasting (small forests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from storelens.plans import jobs


def weekly_series(spark, n, start=dt.date(2024, 1, 1), scale=1.0):
    data = [(start + dt.timedelta(days=i), scale * (100.0 + 50.0 * ((start + dt.timedelta(days=i)).weekday() == 5))) for i in range(n)]
    return spark.createDataFrame(data, "date date, revenue double")


def test_category_forecast_continues_every_series(spark, sf_small):
    got = jobs.category_forecast(spark, sf_small).collect()
    ends = {r["category"]: r["end"] for r in jobs.category_daily_series(spark, sf_small).groupBy("category").agg(F.max("date").alias("end")).collect()}
    assert sorted((str(r["category"]), r["date"]) for r in got) == sorted(
        (str(key), end + dt.timedelta(days=step)) for key, end in ends.items() for step in range(1, 8)
    )
    assert all(r["forecast_revenue"] >= 0 for r in got) and any(r["forecast_revenue"] > 0 for r in got)
