"""Isolation-forest anomaly flags on daily revenue series.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008), on the single
feature revenue, with the usual defaults: each of ``n_trees`` trees is grown
on min(256, n) days drawn without replacement, split at a uniform threshold
between the node's minimum and maximum (values at or below go left), up to
depth ceil(log2 of the sample size). A day's path length is its leaf depth
plus c(leaf size), the average path length of an unsuccessful search in a
binary search tree. The normality score is -2 ** (-mean path / c(sample
size)); ``anomaly_score`` is that score minus its ``contamination`` quantile
within the series, and a day is an anomaly when the result is below zero.

Work split: Spark builds and groups the series, shuffles each series to one
task, and computes the exact per-series quantile and the flags. Inside a
task, NumPy fits and scores one series' forest. A series holds one row per
calendar day, so a group is bounded by the date span of the data, not by the
number of orders, and tens of thousands of product series run in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_TREES = 200
MAX_SAMPLES = 256
CONTAMINATION = 0.03
SEED = 42
MIN_DAYS = 30

_EULER_GAMMA = 0.5772156649015329


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """c(m): expected path length of an unsuccessful BST search among m points."""
    m = np.asarray(size, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    safe = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + _EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def grow_isolation_forest(
    samples: np.ndarray, rng: np.random.Generator, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one isolation tree per row of ``samples`` (trees x sample size).

    All trees grow together, one depth level per step. A node holds a range
    [lo, hi) of its tree's sorted sample; it becomes a leaf at ``max_depth``,
    with a single value, or when all its values are equal. Otherwise it splits
    at a uniform threshold between its minimum and maximum (a draw equal to
    the maximum falls back to the minimum) and values at or below go left.

    Returns per-tree split thresholds, sorted and padded with +inf, and the
    path length (depth + c(leaf size)) of each leaf, left to right and padded
    with NaN: leaf i of a tree covers (threshold[i-1], threshold[i]].
    """
    values = np.sort(samples, axis=1)
    n_trees, size = values.shape
    # Exact integer ranks of the sample values, each tree's row shifted past
    # the previous one, so all rows form one sorted array.
    distinct = np.unique(values)
    stride = distinct.size + 1
    flat_ranks = (np.searchsorted(distinct, values) + np.arange(n_trees)[:, None] * stride).ravel()
    tree = np.arange(n_trees)
    lo = np.zeros(n_trees, dtype=np.int64)
    hi = np.full(n_trees, size, dtype=np.int64)
    leaf_tree, leaf_lo, leaf_path = [], [], []
    cut_tree, cut_value = [], []
    for depth in range(max_depth + 1):
        if tree.size == 0:
            break
        low = values[tree, lo]
        high = values[tree, hi - 1]
        count = hi - lo
        is_leaf = (count <= 1) | (low == high) | (depth >= max_depth)
        leaf_tree.append(tree[is_leaf])
        leaf_lo.append(lo[is_leaf])
        leaf_path.append(depth + average_path_length(count[is_leaf]))
        split = ~is_leaf
        tree, lo, hi, low, high = tree[split], lo[split], hi[split], low[split], high[split]
        cut = rng.uniform(low, high)
        cut = np.where(cut == high, low, cut)
        # Values below lo are <= low <= cut and values from hi on are > cut,
        # so the split is the count of the tree's values at or below the cut:
        # one binary search over all trees' rank rows at once.
        cut_rank = np.searchsorted(distinct, cut, side="right") - 1
        mid = np.searchsorted(flat_ranks, cut_rank + tree * stride, side="right") - tree * size
        cut_tree.append(tree)
        cut_value.append(cut)
        tree = np.concatenate([tree, tree])
        lo, hi = np.concatenate([lo, mid]), np.concatenate([mid, hi])
    leaf_tree = np.concatenate(leaf_tree)
    leaf_lo = np.concatenate(leaf_lo)
    leaf_path = np.concatenate(leaf_path)
    cut_tree = np.concatenate(cut_tree) if cut_tree else np.zeros(0, dtype=np.int64)
    cut_value = np.concatenate(cut_value) if cut_value else np.zeros(0)

    order = np.lexsort((leaf_lo, leaf_tree))
    leaf_tree, leaf_path = leaf_tree[order], leaf_path[order]
    leaf_rank = np.arange(leaf_tree.size) - np.searchsorted(leaf_tree, leaf_tree, side="left")
    paths = np.full((n_trees, int(leaf_rank.max()) + 1), np.nan)
    paths[leaf_tree, leaf_rank] = leaf_path

    order = np.lexsort((cut_value, cut_tree))
    cut_tree, cut_value = cut_tree[order], cut_value[order]
    cut_rank = np.arange(cut_tree.size) - np.searchsorted(cut_tree, cut_tree, side="left")
    width = int(cut_rank.max()) + 1 if cut_rank.size else 0
    thresholds = np.full((n_trees, width), np.inf)
    thresholds[cut_tree, cut_rank] = cut_value
    return thresholds, paths


def path_lengths(thresholds: np.ndarray, paths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum over trees of each value's path length (trees x values work)."""
    total = np.zeros(values.size)
    for t in range(thresholds.shape[0]):
        total += paths[t, np.searchsorted(thresholds[t], values, side="left")]
    return total


def _plain(value):
    """A NumPy scalar as the equal Python value, so seeds do not depend on dtypes."""
    return value.item() if hasattr(value, "item") else value


def _series_seed(seed: int, key_values: tuple) -> int:
    return zlib.crc32(repr((seed,) + tuple(key_values)).encode("utf-8"))


def score_series(
    revenue: np.ndarray,
    key_values: tuple = (),
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = SEED,
) -> np.ndarray:
    """Normality scores (-2 ** (-mean path / c(psi))) of every value of one series."""
    n = len(revenue)
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    rng = np.random.default_rng([seed, _series_seed(seed, key_values)])
    # Each tree draws psi distinct days: those with the psi smallest random keys.
    keys = rng.random((n_trees, n))
    picks = np.argpartition(keys, psi - 1, axis=1)[:, :psi] if psi < n else np.tile(np.arange(n), (n_trees, 1))
    thresholds, paths = grow_isolation_forest(revenue[picks], rng, max_depth)
    total = path_lengths(thresholds, paths, revenue)
    return -np.power(2.0, -(total / n_trees) / float(average_path_length(psi)))


def detect_anomalies(
    series: DataFrame,
    keys: Sequence[str] = (),
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Flag unusual days of each revenue series (keys, date, revenue).

    Returns keys, date, revenue, anomaly, anomaly_score. A series shorter than
    ``min_days`` gets anomaly false and a NULL score; an empty input gives no
    rows. Scores depend only on the series' own values, so equal revenues
    get equal scores and other series never change the result.
    """
    user_keys = list(keys)
    keys = user_keys or ["_series"]
    if not user_keys:
        series = series.withColumn("_series", F.lit(0))
    rows = series.select(*keys, "date", F.col("revenue").cast("double").alias("revenue"))
    key_fields = [series.schema[k] for k in keys]
    scored_schema = T.StructType(
        [*key_fields, T.StructField("date", T.DateType()), T.StructField("revenue", T.DoubleType()),
         T.StructField("_raw", T.DoubleType())]
    )

    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        if len(pdf) < min_days:
            raw = np.full(len(pdf), np.nan)
        else:
            key_values = tuple(_plain(pdf[k].iloc[0]) for k in user_keys)
            raw = score_series(pdf["revenue"].to_numpy(dtype=float), key_values, n_trees, max_samples, seed)
        return pd.DataFrame({**{k: pdf[k] for k in keys}, "date": pdf["date"], "revenue": pdf["revenue"], "_raw": raw})

    # One pass: each series is fitted and scored in its own group, and the
    # offset is a window over the same key partitioning, so neither the input
    # nor the forest is evaluated twice and no further shuffle is needed.
    if user_keys:
        # The per-series work is Python time, not bytes: spread series over at
        # least every task slot instead of letting adaptive execution pack the
        # (small) series rows into a few partitions.
        rows = rows.repartition(2 * series.sparkSession.sparkContext.defaultParallelism, *keys)
    scored = rows.groupBy(*keys).applyInPandas(fit_and_score, schema=scored_schema)
    raw = F.nanvl(F.col("_raw"), F.lit(None).cast("double"))
    offset = F.percentile(raw, F.lit(contamination)).over(Window.partitionBy(*keys))
    score = raw - offset
    return scored.select(
        *user_keys,
        "date",
        "revenue",
        F.coalesce(score < 0, F.lit(False)).alias("anomaly"),
        score.alias("anomaly_score"),
    )
