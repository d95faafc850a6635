"""Lenient parsing of dates and numbers from text."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.functions.money import round_half_even
from storelens.functions.parsing import parse_number_text, parse_timestamp_text


def _parse(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def test_timestamp_forms(spark):
    values = [
        "2025-01-06",
        " 2025-01-06 10:11:12 ",
        "2025-01-06T10:11:12",
        "2025-02-30",
        "2024-13-01",
        "31/12/2024",
        "2024-1-5",
        "2024-01-01 24:00:00",
        "2024-01-01 10:11:12.5",
        "N/A",
        "",
        None,
        "yesterday",
        "2024-02-29",
        "2023-02-29",
        "2024-00-10",
    ]
    got = _parse(spark, values, parse_timestamp_text)
    assert got[0] == dt.datetime(2025, 1, 6)
    assert got[1] == dt.datetime(2025, 1, 6, 10, 11, 12)
    assert got[2] == dt.datetime(2025, 1, 6, 10, 11, 12)
    assert got[3:13] == [None] * 10
    assert got[13] == dt.datetime(2024, 2, 29)
    assert got[14:] == [None, None]


def test_number_forms(spark):
    values = ["3", " 3", "2.5", "4.0", "-1", "0.05", "1.5", "1e3", "NaN", "Infinity", "5%", "$19.99", "n/a", "", None, "abc", "1e400", "1.5d"]
    got = _parse(spark, values, parse_number_text)
    assert got[:8] == [3.0, 3.0, 2.5, 4.0, -1.0, 0.05, 1.5, 1000.0]
    assert got[8:] == [None] * 10


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (0.135,), (-5.0,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.0, 0.14, -5.0]
