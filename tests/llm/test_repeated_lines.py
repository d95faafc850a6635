"""Line removal against a comparison of all pairs of lines."""

from __future__ import annotations

import random
import re

from storelens.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, line int, removed_lines string"


def word_edits(one, other):
    """Edit distance over words, by its definition."""
    costs = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, costs[0] = costs[0], i
        for j, b in enumerate(other, 1):
            before, costs[j] = costs[j], min(before + (a != b), costs[j] + 1, costs[j - 1] + 1)
    return costs[-1]


def by_all_pairs(documents):
    seen, out = [], []
    for doc_id, text in documents:
        kept = []
        for line in (text or "").split("\n"):
            words = re.findall(r"[^\x20\x09-\x0D]+", line.lower())
            if len(words) < 5:
                kept.append(line)
                continue
            if not any(abs(len(words) - len(other)) < 2 and word_edits(words, other) <= 1 for other in seen):
                kept.append(line)
            seen.append(words)
        out.append((doc_id, None if text is None else "\n".join(kept)))
    return out


def cleaned(spark, documents):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], SCHEMA)
    result = without_repeated_lines(df)
    assert result.columns == ["doc_id", "text", "line", "removed_lines"]
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def test_matches_all_pairs(spark):
    draw = random.Random(5)
    lines = []  # made up for this test
    for n in [3, 5, 6, 9, 12, 20, 30, 60]:
        line = [draw.choice(["alpha", "Bee", "çe", "de"]) + draw.choice(["", "", "", ",", "."]) for _ in range(n)]
        lines.append(line)
        for _ in range(4):
            copy = list(line)
            copy[draw.randrange(n)] = "new,"
            del copy[draw.randrange(n)]
            lines.append(copy)
    documents = []
    for i in range(60):
        picked = [" ".join(draw.choice(lines)) for _ in range(draw.randrange(6))]
        documents.append((i, "\n".join(picked + [""] * draw.randrange(2))))
    expected = by_all_pairs(documents)
    assert sum(a != b for a, b in zip(expected, documents, strict=True)) > 20
    assert cleaned(spark, documents) == sorted(expected, key=repr)


def test_one_word_differs(spark):
    draw = random.Random(6)
    documents = []  # made up for this test
    for n in [5, 6, 7, 8, 9, 13, 40] * 16:
        line = [f"w{draw.randrange(10**6)}" for _ in range(n)]
        near, far = list(line), list(line)
        taken = near.pop(at := draw.randrange(n))
        at = draw.choice([at, at, draw.randrange(n)])
        near[at:at] = draw.choice([[], ["new"], ["new"], [taken]])
        if draw.random() < 0.5:
            line, near = near, line
        far[0], far[-1] = "other", "words"
        documents += [(len(documents) + i, " ".join(words)) for i, words in enumerate([line, near, far])]
    expected = by_all_pairs(documents)
    assert sum(text == "" for _, text in expected) >= 70
    assert cleaned(spark, documents) == sorted(expected, key=repr)


def test_moved_words_stay(spark):
    line = "one two three four five six".split()  # made up for this test
    texts = [" ".join(line[1:] + line[:1]), " ".join(line), " ".join([line[1], line[0], *line[2:]]), " ".join(line[:3] + ["x"] + line[3:])]
    assert cleaned(spark, list(enumerate(texts))) == [(0, texts[0]), (1, texts[1]), (2, texts[2]), (3, "")]


def test_odd_rows(spark):
    line = "this line has seven words in it"
    documents = [(1, line), (1, line), (2, None), (3, ""), (4, f"{line}\n{line}"), (None, line), (5, "\n\n")]
    assert cleaned(spark, documents) == sorted(
        [(1, line), (1, line), (2, None), (3, ""), (4, ""), (None, ""), (5, "\n\n")], key=repr
    )
    assert cleaned(spark, []) == []
    numbered = "\n".join(f"line {i} of a very long document" for i in range(40_000))
    assert cleaned(spark, [(1, numbered), (2, "short\n" + numbered)]) == [(1, numbered.split("\n")[0]), (2, "short")]
    long = "\n".join(f"line {i} of a very long document {i}" for i in range(40_000))
    assert cleaned(spark, [(1, long), (2, "short\n" + long)]) == [(1, long), (2, "short")]
