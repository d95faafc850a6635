"""Repeated word runs and byte strings against a direct search."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from storelens.llm import passages
from storelens.llm.substring_index import REPEATED_WORDS, WaveletMatrix, without_repeated_word_runs
from storelens.llm.suffix_array import REPEATED_BYTES, maximal_repeats, without_repeated_substrings

SCHEMA = "doc_id long, text string, start int, row string"


def by_search(documents, by_words):
    size = 20 if by_words else 50
    split = (lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t)) if by_words else (lambda t: [bytes([b]) for b in t])
    seen, out = {}, []
    for doc_id, text in sorted(documents, key=lambda d: (d[0] is None, d[0])):
        symbols = split((text or "").encode())
        gone = np.zeros(len(symbols), dtype=bool)
        for i in range(len(symbols) - size + 1):
            window = tuple(symbols[i : i + size])
            if window in seen and (by_words or seen[window] != doc_id):
                gone[i : i + size] = True
            seen.setdefault(window, doc_id)
        kept = (b" " if by_words else b"").join(s for s, g in zip(symbols, gone, strict=True) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((doc_id, len(symbols), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


def made_up(seed):
    """Texts made up for this test: shared passages, near copies, copies, repeats within a text."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "of", "THE"]
    shared = [draw.choices(vocabulary, k=k) for k in (8, 19, 20, 21, 45, 120)]
    texts = []
    for _ in range(70):
        parts = [draw.choice([draw.choice(shared), draw.choices(vocabulary, k=draw.randrange(40))]) for _ in range(4)]
        texts.append(draw.choice([" ", "  ", "\n"]).join(w for p in parts for w in p))
    texts += texts[:9] + [t + " end" for t in texts[9:15]] + ["a" * 300, "a" * 200, "", "one"]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("shard", [2_000_000, 2_000])
@pytest.mark.parametrize("by_words", [True, False])
def test_matches_a_direct_search(spark, monkeypatch, by_words, shard):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard)
    documents = made_up(shard)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], SCHEMA)
    result = (without_repeated_word_runs if by_words else without_repeated_substrings)(df)
    found = sorted(((*r[:5], bytes(r[5])) for r in result.collect()), key=repr)
    assert found == by_search(documents, by_words)


@pytest.mark.parametrize("what", [REPEATED_WORDS, REPEATED_BYTES])
def test_common_passages_fit_no_single_index(spark, monkeypatch, what):
    monkeypatch.setattr(passages, "COMMON_PLACES", 10, raising=False)
    draw = random.Random(3)
    quoted = " ".join(f"quoted{i}" for i in range(30))
    own = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(25)) for _ in range(120)]  # made up for this test
    documents = [*enumerate(f"{text} {quoted} {text[::-1]}" for text in own), *((200 + i, t) for i, t in made_up(4))]

    def find(segments, what, search=what.find):
        assert sum(b"quoted15" in text for text in segments[2]) <= 10
        return search(segments, what)

    df = spark.createDataFrame(documents, "doc_id long, text string")
    result = passages.without_repeated_passages(df, replace(what, find=find))
    assert sorted(((*r[:5], bytes(r[5])) for r in result.collect()), key=repr) == by_search(documents, what.by_words)


@pytest.mark.parametrize("remove", [without_repeated_word_runs, without_repeated_substrings])
def test_odd_rows(spark, remove):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, text + " more"), (5, "x " * 30_000)]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    left = sorted(((r.doc_id, bytes(r.kept).decode().strip()) for r in remove(df).collect()), key=repr)
    long = "x" if remove is without_repeated_word_runs else "x " * 29_999 + "x"
    assert left == sorted([(1, text), (1, text), (2, ""), (3, ""), (None, ""), (4, "more"), (5, long)], key=repr)
    assert remove(df.limit(0)).collect() == []


def test_wavelet_matrix_counts():
    symbols = np.random.default_rng(1).integers(0, 37, size=1000)
    matrix = WaveletMatrix(symbols, 37)
    for end in (0, 1, 63, 64, 999, 1000):
        counts = matrix.count(np.arange(37), np.full(37, end))
        assert counts.tolist() == np.bincount(symbols[:end], minlength=37).tolist()


@pytest.mark.parametrize("window", [3, 8, 11])
def test_maximal_repeats_with_all_occurrences(window):
    draw = random.Random(window)
    for _ in range(40):
        texts = [bytes(draw.choices(b"ab\0", k=draw.randrange(window, 50))) for _ in range(draw.randrange(1, 7))]
        places = [(i, k) for i, text in enumerate(texts) for k in range(len(text) - window + 1)]
        found = maximal_repeats(texts, window)
        groups = {}
        for length, first, last in zip(found.length, found.first, found.last, strict=True):
            where = {places[p] for p in found.places[first:last]}
            assert len({texts[i][k : k + length] for i, k in where}) == 1 and len(where) == last - first
            i, k = min(where)
            groups[texts[i][k : k + length]] = where
        assert len(groups) == len(found.length)

        occurrences = {}
        for i, k in places:
            for end in range(k + window, len(texts[i]) + 1):
                occurrences.setdefault(texts[i][k:end], set()).add((i, k))

        def differ(around):  # the end of a text differs from everything
            return len(set(around)) > 1 or None in around

        assert groups == {
            string: where
            for string, where in occurrences.items()
            if len(where) > 1
            and differ([texts[i][k - 1] if k else None for i, k in where])
            and differ([texts[i][k + len(string)] if k + len(string) < len(texts[i]) else None for i, k in where])
        }
