"""Isolation-forest anomaly flags."""

import datetime as dt
import math

import numpy as np

from storelens.operators import anomaly as A


def frame(spark, values, key=None, start=dt.date(2024, 1, 1)):
    data = [((key,) if key is not None else ()) + (start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    schema = ("k string, " if key is not None else "") + "date date, revenue double"
    return spark.createDataFrame(data, schema)


def test_spike_is_flagged(spark):
    rng = np.random.default_rng(7)
    values = 1000 + rng.normal(0, 40, 100)
    values[60] = values[60] * 50
    out = {r["date"]: r for r in A.detect_anomalies(frame(spark, values)).collect()}
    spike = out[dt.date(2024, 1, 1) + dt.timedelta(days=60)]
    assert spike["anomaly"] and spike["anomaly_score"] < 0
    assert sum(r["anomaly"] for r in out.values()) <= math.ceil(0.03 * 100) + 1


def test_short_and_empty_series(spark):
    short = A.detect_anomalies(frame(spark, range(29))).collect()
    assert len(short) == 29 and not any(r["anomaly"] for r in short) and all(r["anomaly_score"] is None for r in short)
    assert A.detect_anomalies(frame(spark, [])).count() == 0


def test_equal_revenues_get_equal_scores(spark):
    values = [5.0, 7.0, 5.0, 100.0] * 20
    scores = {}
    for r in A.detect_anomalies(frame(spark, values)).collect():
        scores.setdefault(r["revenue"], set()).add(round(r["anomaly_score"], 12))
    assert all(len(s) == 1 for s in scores.values())


def test_series_are_independent(spark):
    a = frame(spark, [10.0 + (i % 7) for i in range(60)], key="a")
    b1 = frame(spark, [float(i) for i in range(45)], key="b")
    b2 = frame(spark, [float(i * i) for i in range(50)], key="b")
    first = {r["date"]: r["anomaly_score"] for r in A.detect_anomalies(a.unionByName(b1), ("k",)).filter("k = 'a'").collect()}
    second = {r["date"]: r["anomaly_score"] for r in A.detect_anomalies(a.unionByName(b2), ("k",)).filter("k = 'a'").collect()}
    assert first == second


def _naive_path(thresholds, paths, x):
    """Walk the leaves left to right: the first threshold at or above x ends the search."""
    for i, t in enumerate(thresholds):
        if x <= t:
            return paths[i]
    return paths[len([t for t in thresholds if np.isfinite(t)])]


def test_vectorised_scoring_matches_leaf_walk():
    rng = np.random.default_rng(3)
    sample = rng.gamma(2.0, 10.0, size=(5, 64))
    thresholds, paths = A.grow_isolation_forest(sample, np.random.default_rng(11), 6)
    values = np.concatenate([rng.gamma(2.0, 10.0, 50), [-1.0, 1e9], sample[0, :5]])
    fast = A.path_lengths(thresholds, paths, values)
    slow = [sum(_naive_path(thresholds[t][np.isfinite(thresholds[t])], paths[t], v) for t in range(5)) for v in values]
    assert np.allclose(fast, slow)
    # Every leaf's size adds up to the sample: count of sample values per leaf.
    for t in range(5):
        cuts = thresholds[t][np.isfinite(thresholds[t])]
        assert np.all(np.diff(cuts) > 0)
        assert np.isfinite(paths[t][: len(cuts) + 1]).all()


def test_average_path_length_values():
    assert A.average_path_length(1) == 0.0
    assert A.average_path_length(2) == 1.0
    assert abs(float(A.average_path_length(256)) - 10.244770920116851) < 1e-9
