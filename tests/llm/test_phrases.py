import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from storelens import session
from storelens.llm import phrases
from storelens.llm.phrases import collocations

WORDS = ["the", "The", "new", "york", "city", "of", "ÄRGER", "a\x00b", "x"]


def expected(rows, max_words, min_count, covered_percent, top):
    """Every step spelled out over all phrases of all pieces."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, max_words + 1):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        scored = []
        for phrase, a in candidates.items():
            inside = any(
                len(other) > len(phrase)
                and 100 * b >= covered_percent * a
                and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
                for other, b in candidates.items()
            )
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("max_words, min_count, top", [(3, 4, 50), (4, 3, 2000), (2, 3, 5)])
def test_phrases_equal_a_count_of_every_phrase(spark, monkeypatch, max_words, min_count, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 300)
    draw = random.Random(max_words)
    rows = [(None, "en"), ("", "en"), (" \t.,", None), ("new york city", None)]
    for _ in range(60):
        mark = [" ", " ", " ", "  ", "\t", ". ", "\n", ","]
        text = "".join(draw.choice(WORDS[: draw.choice([4, 9])]) + draw.choice(mark) for _ in range(draw.randrange(40)))
        rows.append((text, draw.choice(["en", "en", "de", None])))
    rows += rows[-5:]
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, a int, name int")
    got = collocations(docs.repartition(3), max_words, min_count, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, max_words, min_count, 50, top)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_task_holds_few_blocks_of_text_at_a_time(spark, monkeypatch):
    monkeypatch.setitem(session.LARGE_ROWS, "parquet.block.size", 20_000)
    draw, groups, stage_table = random.Random(1), {}, phrases.stage_table

    def staged(df, name, **options):
        table = stage_table(df, name, **options)
        files = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in table.inputFiles()]
        groups.setdefault(name, [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)])
        return table

    monkeypatch.setattr(phrases, "stage_table", staged)
    texts = [" ".join(str(draw.randrange(500)) for _ in range(5000)) for _ in range(30)]
    documents = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # a block for each text
    try:
        collocations(documents, max_words=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name in ("phrase-words", "phrase-places"):
        assert sum(groups[name]) == 30 and max(groups[name]) <= 3
