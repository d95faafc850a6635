"""Benchmark decontamination against a direct search over word windows."""

from __future__ import annotations

import random
import re

import pytest

from storelens.llm.decontamination import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, window int"
BENCHMARK = "item_id long, text string, fingerprint string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_search(documents, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item_id)
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in range(1, 11):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc_id, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(out, key=repr)


def judged(spark, documents, items):
    d = spark.createDataFrame([(i, t, "en", 1) for i, t in documents], DOCUMENTS)
    b = spark.createDataFrame([(i, t, "x") for i, t in items], BENCHMARK)
    return sorted((tuple(r) for r in contaminated_documents(d, b).collect()), key=repr)


def test_matches_a_direct_search(spark):
    draw = random.Random(3)
    vocabulary = ["Alpha", "beta", "Éa", "x1", "of", "the", "Σας", "and"]
    # Texts made up for this test: few words, so that chance matches are common.
    items = [(i, " ".join(draw.choices(vocabulary, k=n))) for i, n in enumerate([1, 3, 9, 10, 11, 25, 40, 40])]
    items[0] = (0, "Unique")
    documents = [(i, ", ".join(draw.choices(vocabulary, k=draw.choice([2, 12, 200])))) for i in range(20)]
    documents += [(50 + i, f"lead in {text.upper() if i % 2 else text}; and out") for i, text in items]
    documents += [(99, items[6][1] + "\n" + items[5][1])]
    assert judged(spark, documents, items) == by_search(documents, items)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    items = [(1, passage), (1, passage), (2, None), (3, "..."), (None, passage)]
    documents = [(1, None), (2, ""), (3, passage), (3, passage), (3, "other text"), (None, passage), (None, None)]
    documents += [(7, "word " * 30_000 + passage)]
    assert judged(spark, documents, items) == by_search(documents, items)


@pytest.mark.parametrize("items", [[], [(1, ""), (2, None)]])
def test_benchmark_without_words(spark, items):
    assert judged(spark, [(1, "some words here"), (2, None)], items) == [(1, 3, 0, [], False), (2, 0, 0, [], False)]


def test_no_documents(spark):
    assert judged(spark, [], [(1, "a b c")]) == []
