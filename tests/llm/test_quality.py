"""Quality classification: held-out accuracy, exact top-k and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from storelens.llm.quality import best_cut, good_documents, kth_largest, score_quality

SCHEMA = "doc_id long, text string, log_weight string, kept int"


def made_up(n):
    """Prose and junk made up for this test; one in five is junk, half have labels."""
    draw = random.Random(9)
    stems = [a + b for a in ["ka", "lo", "mi", "ter"] for b in ["na", "rus", "e", "din", "sol"]]
    texts, labels = [], []
    for i in range(n):
        words = [draw.choice(stems) + draw.choice(["", "s", "en"]) for _ in range(draw.choice([6, 40, 400]))]
        bad = i % 5 == 0
        texts.append((i, " ".join(w + "###" if bad and draw.random() < 0.7 else w for w in words), "x", 1))
        if i % 2:
            labels.append((i, int(not bad)))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = made_up(1000)
    documents, labels = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")
    result = {r.doc_id: r.kept for r in score_quality(documents, labels).collect()}
    unseen = [i for i in result if i % 2 == 0]
    assert sum(result[i] for i in unseen if i % 5) >= 0.99 * sum(1 for i in unseen if i % 5)
    assert sum(result[i] for i in unseen if i % 5 == 0) <= 0.02 * len(unseen)
    kept = good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, keep in result.items() if keep}


def test_toxic_documents_go(spark):
    """Insults made up for this test, in several forms, each in a few documents."""
    texts, labels = made_up(1000)
    draw = random.Random(4)
    toxic = set(range(3, 1000, 7))
    texts = [
        (i, " ".join([text, draw.choice(["grumbolt", "vexwort"]) + draw.choice(["", "s", "ish"])]) if i in toxic else text, x, n)
        for i, text, x, n in texts
    ]
    labels = [(i, good, int(i in toxic)) for i, good in labels] + [(None, 1, 1), (1, None, None)]
    documents = spark.createDataFrame(texts, SCHEMA)
    result = score_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    result = {r.doc_id: r.kept for r in result.collect()}
    assert not any(result[i] for i in toxic)
    clean = [i for i in result if i not in toxic and i % 5]
    assert sum(result[i] for i in clean) >= 0.99 * len(clean)


def test_equal_scores_stay_together():
    scores, good = np.array([0.0] * 9 + [1.0]), np.array([False] * 4 + [True] * 6)
    assert best_cut(scores, good) < 0


def test_odd_rows(spark):
    documents = spark.createDataFrame(
        [(1, None, "a", 1), (2, "", "a", 1), (3, "a b", "a", 1), (3, "a b", "a", 1), (None, "c " * 50_000, "a", 1)], SCHEMA
    )
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels in [none, spark.createDataFrame([(3, 1), (3, None), (None, 0), (1, 0)], none.schema)]:
        result = sorted(((r.doc_id, r.kept) for r in score_quality(documents, labels).collect()), key=repr)
        assert result == [(1, False), (2, False), (3, True), (3, True), (None, True)]
        assert score_quality(documents.limit(0), labels).collect() == []


def test_kth_largest(spark):
    values = spark.range(50_000).select(F.floor(F.sqrt("id")).cast("double").alias("v"))
    ordered = sorted((r.v for r in values.collect()), reverse=True)
    assert [kth_largest(values, "v", k) for k in (1, 777, 50_000)] == [ordered[0], ordered[776], ordered[-1]]
