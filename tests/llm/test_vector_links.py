"""Embedding links against all pairs, and recall of the small-world graph."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm.small_world import SmallWorld
from storelens.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, class_id string, kept int"


def clustered(n, seed=0, size=32):
    """Vectors made up for this test: loose groups with near copies in them."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(n // 20, size))
    noise = draw.choice([0.05, 0.3, 0.8], size=(n, 1))
    return (centres[draw.integers(len(centres), size=n)] + noise * draw.normal(size=(n, size))).astype(np.float32)


def test_recall_of_the_graph():
    vectors = clustered(6000).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    truth = vectors @ vectors.T >= 0.93
    found = np.zeros_like(truth)
    for query, vector in SmallWorld(vectors).within(vectors, 0.93):
        assert truth[query, vector].all()
        found[query, vector] = True
    assert found.sum() >= 0.98 * truth.sum()


def test_rare_links_are_found_in_a_poor_graph():
    draw = np.random.default_rng(8)  # unrelated vectors made up for this test, and near copies of a few
    vectors, queries = draw.normal(size=(3000, 32)), draw.normal(size=(1000, 32))
    asking = np.setdiff1d(np.arange(1000), np.linspace(0, 999, 64).astype(int))[::20]
    queries[asking] = vectors[asking] + 0.1 * queries[asking]
    vectors, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, queries))
    graph = SmallWorld(vectors)
    graph.layers[-1][1][:, 3:] = -1
    found = {(q, v) for some in graph.within(queries, 0.93) for q, v in zip(*some, strict=True)}
    assert found == set(zip(*np.nonzero(queries @ vectors.T >= 0.93), strict=True)) and len(found) == len(asking)


@pytest.mark.parametrize("shard", [8192, 90])
def test_matches_all_pairs(spark, shard):
    vectors = np.vstack([clustered(500, seed=3), np.tile(clustered(20, seed=4)[:1], (60, 1))])
    labels = np.arange(len(vectors)) % 2
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    root = np.arange(len(vectors))
    while (new := np.where(linked, root[None], len(root)).min(axis=1)).tolist() != root.tolist():
        root = new
    expected = [(i, int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(vectors))]
    rows = [(i, v.tolist(), int(labels[i]), "x", 1) for i, v in enumerate(vectors)]
    result = linked_vectors(spark.createDataFrame(rows, SCHEMA), shard=shard)
    assert sorted(tuple(r) for r in result.collect()) == expected


def test_odd_rows(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    rows = [(1, one, 1), (1, one, 1), (2, [2.0, 4.0], 1), (3, one, 2), (4, one, None), (None, one, 1), (5, None, 1), (6, [], 1)]
    rows += [(7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [1.0, nan], 1), (10, [inf, 1.0], 1), (11, [1.0, 2.0, 3.0], 1)]
    rows += [(12, [1e-30, 2e-30], 1)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = sorted((tuple(r) for r in linked_vectors(df).collect()), key=repr)
    linked = {1: (3, 1, True), 2: (3, 1, False), 12: (3, 1, False)}
    assert found == sorted(((i, *linked.get(i, (0, i, True))) for i, _, _ in rows), key=repr)
    assert linked_vectors(df.limit(0)).collect() == []
