"""The corpus pipeline over real tables and over empty ones."""

from __future__ import annotations

import corpus_pipeline
from storelens.llm.queries import read_table


def test_stages_pass_documents_on(spark, sf_small):
    documents = read_table(spark, sf_small, "documents")
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.schema.simpleString() == documents.schema.simpleString()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    tokens = corpus_pipeline.run(spark, sf_small).collect()
    assert len(tokens) == sizes[-1] and all(t.decodes_exactly for t in tokens)


def test_no_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark, sf_small):
    line = "a line of text that comes twice"  # made up for this test
    rows = [(1, line, 7, len(line)), (2, f"{line}\nanother line", 8, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int, n_chars int")
    cut = corpus_pipeline.line_dedup(spark, docs, sf_small)
    assert sorted(map(tuple, cut.collect())) == [(1, line, 7, len(line)), (2, "another line", 8, 12)]
