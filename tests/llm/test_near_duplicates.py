"""Near-duplicate groups and components against brute force."""

from __future__ import annotations

import random
import re

from storelens.llm import near_duplicates
from storelens.llm.components import connected_components
from storelens.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string, key long"


def shingles(text, n=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def by_all_pairs(documents):
    sets = {i: shingles(t) for i, t in documents}
    component = {i: i for i in sets}

    def find(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted([find(a), find(b)])
                component[high] = low
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def grouped(spark, documents):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in documents], SCHEMA)
    return sorted((tuple(r) for r in near_duplicate_groups(df, shingle=4).collect()), key=repr)


def copies(draw):
    """Texts made up for this test: originals, copies with a few changed words, a shared passage."""
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "THE", "of"]
    passage = draw.choices(vocabulary, k=50)
    texts = []
    for length in [1, 2, 4, 5, 8, 12, 20, 28, 33, 60, 110, 300, 900]:
        original = draw.choices(vocabulary, k=length)
        texts.append(original)
        for _ in range(8):
            copy = list(original)
            for _ in range(draw.randint(0, 1 + length // 40)):
                copy[draw.randrange(length)] = draw.choice(vocabulary)
            texts.append(copy + draw.choices(vocabulary, k=draw.choice([0, 0, 1, length // 12])))
        texts.append(draw.choices(vocabulary, k=length) + passage)
    draw.shuffle(texts)
    return [(i, draw.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    documents = copies(random.Random(11))
    expected = by_all_pairs(documents)
    assert sum(not kept for *_, kept in expected) > 40
    assert grouped(spark, documents) == sorted(expected, key=repr)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    documents = copies(random.Random(12))
    assert grouped(spark, documents) == sorted(by_all_pairs(documents), key=repr)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    documents = [(5, text), (5, text), (3, text + " "), (None, text), (8, None), (9, ""), (10, " \n"), (11, "hi"), (12, "HI")]
    long = "word " * 100_000
    assert grouped(spark, [*documents, (20, long), (21, long + "end")]) == sorted(
        [(5, 4, 3, False), (5, 4, 3, False), (3, 4, 3, True), (None, 4, None, True), (8, 0, 8, True), (9, 0, 9, True)]
        + [(10, 0, 10, True), (11, 1, 11, True), (12, 1, 11, False), (20, 1, 20, True), (21, 2, 21, True)],
        key=repr,
    )
    assert grouped(spark, []) == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(50, 80)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in [1, *range(50, 80)]} | {8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
