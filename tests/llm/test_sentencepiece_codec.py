"""SentencePiece encoding: exact round trips and the library's ids."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from storelens.llm.sentencepiece_codec import (
    decode,
    decode_documents,
    default_model,
    encode,
    encode_documents,
    load_vocabulary,
    pieces_in_order,
)

TEXTS = ["Hello  world.\nThe end", " lead", "trail ", "", "\t\r\n", "▁ is no space", "你好 ①ﬁ \U0001f600", "x" * 5000, "a\x00b", "   " * 40]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model())


def test_round_trip(vocabulary):
    draw = random.Random(2)
    made_up = ["".join(draw.choices("abc déü▁\n .,木", k=draw.randrange(300))) for _ in range(200)]
    for text in TEXTS + made_up:
        assert decode(np.frombuffer(encode(text, vocabulary), np.int32).tolist(), vocabulary) == text


def test_ids_equal_those_of_the_library(vocabulary, sf_medium):
    library = SentencePieceProcessor(model_file=default_model())
    texts = [t for t in pq.read_table(f"{sf_medium}/documents.parquet", columns=["text"])["text"].to_pylist() if t]
    draw = random.Random(4)
    texts += ["".join(draw.choices("etaoin shr", k=length)) for length in [1, 5, 30, 400, 4000]]
    texts += [text for text in TEXTS if text and "▁" not in text]
    for text, ids in zip(texts, library.encode(texts, num_threads=1)):
        assert np.frombuffer(encode(text, vocabulary), np.int32).tolist() == ids
        if len(text) < 5000:  # without the boundaries known beforehand
            assert list(pieces_in_order(" " + text, vocabulary)) == ids


def test_ids_are_handed_out_before_the_end(vocabulary):
    class Watched:
        seen = 0

        def iter(self, text):
            for last, piece in vocabulary.matcher.iter(text):
                self.seen = last
                yield last, piece

    watched = replace(vocabulary)
    watched.matcher = Watched()
    first = next(pieces_in_order("the end of it all " * 500, watched))
    assert isinstance(first, int) and 0 < watched.matcher.seen < 500


def test_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "y"), (3, "again", "z"), (4, None, None)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"))
    assert all(r.decodes_exactly and r.n_tokens == len(r.token_ids) for r in encoded.collect())
    back = sorted(((r.doc_id, r.text) for r in decode_documents(encoded).collect()), key=repr)
    assert back == sorted(((i, t or "") for i, t, _ in rows), key=repr)
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
