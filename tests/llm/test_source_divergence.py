import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import source_divergence
from storelens.llm.source_divergence import _shares
from storelens.llm.source_divergence import source_divergence as audit

BILLION = 1_000_000_000


def expected(rows, min_documents, top):
    found, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", lang or "", s or "") for t, lang, s in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in terms]
        groups.add((lang, source))
        found[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = {s for g, s in groups if g == lang}

        def shares(counts):
            whole = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + BILLION * (counts[t] + 1) // whole for t in kept}

        p = shares(found[lang, source])
        everything = sum((found[lang, s] for s in sources), Counter())
        q = shares(everything)
        pairs = []
        for other in sources - {source}:
            r = shares(found[lang, other])
            pairs.append((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode()))
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if found[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 200])
def test_audit_equals_every_term_valued_by_itself(spark, monkeypatch, top):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 200)
    monkeypatch.setattr(source_divergence, "CELLS_AT_ONCE", 50)
    draw = random.Random(3)
    vocabulary = [a + b for a in ("the", "The", "é", "x", "日", "q") for b in ("", "a", "b", "ing", "z", "É")]
    rows = [(None, None, None), ("", "en", "empty"), ("once", "lonely", "s1"), ("1 2 3", "lonely", "s2")]
    for _ in range(120):
        text = "".join(draw.choice(vocabulary[: draw.choice([8, 36])]) + draw.choice(" \n,1_'") for _ in range(draw.randrange(30)))
        rows.append((text, draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "s10", "ß", None])))
    rows += rows[-4:]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, number int, count int")
    got = audit(docs.repartition(3), top=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, top)


def test_shares_are_exact_beyond_64_bits():
    counts, whole = np.array([0, 10**13, 2 * 10**13 - 1]), np.array([2 * 10**13] * 3)
    assert _shares(counts, whole).tolist() == [1 + BILLION * (c + 1) // w for c, w in zip(counts.tolist(), whole.tolist())]


def test_no_documents_have_no_sources(spark):
    assert audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
