"""Encode texts to SentencePiece ids and back, by a streaming search over piece boundaries.

The model merges characters to pieces by rank, so a text has exactly one right
segmentation, and it is right if every two neighbours in it are: merging their
joined text gives the two again. So each beginning of a text ends in exactly
one piece that may follow the piece before it. The search walks over a text
once and keeps that piece for each of the last few characters, as many as the
longest piece has. An Aho-Corasick automaton over all pieces names those that
end at each character. As soon as all ways back from these characters meet at
one boundary, the ids up to it are final and are handed out, so memory does not
grow with the text.

Two boundaries are certain beforehand: pieces hold spaces at their start only,
and some characters are part of no longer piece. The stretches between them
are mostly words that come again and again, so their ids are remembered, up to
a fixed number of stretches in each Python worker.

Ids are those of the SentencePiece library, but for one character: the one that
stands for a space in pieces is encoded as its UTF-8 bytes, as are characters
without a piece, so that decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED = 200_000
REMEMBERED_PAIRS = 1_000_000
NO_PIECE = -1
TEXTS_AT_ONCE = 500


@dataclass
class Vocabulary:
    """The pieces of a SentencePiece model with their scores; spaces are written as spaces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[bytes]
    longest: int = 0
    known: dict[str, bytes] = field(default_factory=dict)
    pairs: dict[tuple[int, int], bool] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        self.matcher = ahocorasick.Automaton()
        for piece, (number, _) in self.pieces.items():
            self.matcher.add_word(piece, (len(piece), number))
        self.matcher.make_automaton()
        joined = {c for piece in self.pieces if len(piece) > 1 for c in piece}
        alone = re.escape("".join(chr(c) for c in range(128) if chr(c) not in joined and c != 32))
        self.stretches = re.compile(f" *[^ {alone}]+|[{alone}]| +" if alone else " *[^ ]+| +").findall

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: join the neighbours of best rank, the first of equals, until none join."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.pieces.get(a + b, (0, -math.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -math.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves two pieces as they are where they meet; NO_PIECE joins nothing."""
        together = [self.texts[i].decode() for i in (before, piece) if i != NO_PIECE]
        fits = self.merged("".join(together)) == together
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[before, piece] = fits
        return fits


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte pieces whose pieces hold spaces at their start only."""
    return parse_vocabulary(read_model(model_file))


@lru_cache(maxsize=1)
def parse_vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a model file's content; a Python worker keeps it from task to task."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    pieces, byte_ids, texts = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            text = piece.replace(SPACE, " ")
            if " " in text.lstrip(" "):
                raise ValueError(f"piece {piece!r} has a space after other characters")
            pieces[text] = i, model.get_score(i)
            texts.append(text.encode())
    if 0 in byte_ids:
        raise ValueError("the model has no pieces for single bytes")
    return Vocabulary(pieces, byte_ids, texts)


def pieces_in_order(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of a text's pieces, as soon as they are certain."""
    longest, pairs = vocabulary.longest, vocabulary.pairs
    done, ending, back = 0, [NO_PIECE], [0]  # the piece that ends at each boundary from ``done`` on, and its start
    reached, settled = 0, True  # they end here

    def ids(until: int) -> list[int]:
        out = []
        while until > done:
            start, piece = back[until - done], ending[until - done]
            out.append([vocabulary.byte_ids[b] for b in text[start:until].encode()] if piece == NO_PIECE else [piece])
            until = start
        return [i for part in reversed(out) for i in part]

    def agreed_boundary() -> int:
        """The last boundary that all segmentations which a later piece may continue have in common."""
        agreed = reached
        for live in range(reached - 1, reached - longest, -1):
            while live != agreed:
                if live > agreed:
                    live = back[live - done]
                else:
                    agreed = back[agreed - done]
        return agreed

    end_of_text = len(text) - 1, (0, NO_PIECE)
    for last, (length, piece) in chain(vocabulary.matcher.iter(text), [end_of_text] if text else []):
        while reached <= last:
            if reached and reached % (4 * longest) == 0 and (agreed := agreed_boundary()) > done:
                yield from ids(agreed)
                del ending[: agreed - done], back[: agreed - done]
                done = agreed
            ending.append(NO_PIECE)
            back.append(reached)
            reached += 1
            settled = False
        if settled or not length:
            continue
        fits = length == 1  # exactly one piece fits, longer ones come first: a single character is what is left then
        if not fits:
            before = ending[reached - length - done]
            fits = pairs.get((before, piece))
            if fits is None:
                fits = vocabulary.may_follow(before, piece)
        if fits:
            ending[-1], back[-1], settled = piece, reached - length, True
    yield from ids(len(text))


def encode(text: str, vocabulary: Vocabulary) -> bytes:
    """The text's ids as 32-bit integers, one after the other."""
    known, out = vocabulary.known, []
    if not text:
        return b""
    for stretch in vocabulary.stretches(" " + text):
        ids = known.get(stretch)
        if ids is None:
            ids = array("i", pieces_in_order(stretch, vocabulary)).tobytes()
            if len(known) >= REMEMBERED:
                known.clear()
            if len(stretch) <= 64:
                known[stretch] = ids
        out.append(ids)
    return b"".join(out)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of ids; ``encode`` puts one space before every text, which goes again."""
    return b"".join(map(vocabulary.texts.__getitem__, ids)).decode(errors="replace")[1:]


def _encoder(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = parse_vocabulary(model)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                ids, lengths, exact = [], [], []
                for text in batch.column("text").to_pylist():
                    packed = encode(text or "", vocabulary)
                    ids.append(packed)
                    lengths.append(len(packed) // 4)
                    exact.append(decode(np.frombuffer(packed, np.int32).tolist(), vocabulary) == (text or ""))
                offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat), pa.array(lengths, pa.int32()), pa.array(exact)],
                    ["doc_id", "token_ids", "n_tokens", "decodes_exactly"],
                )

    return run


def _decoder(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = parse_vocabulary(model)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                texts = [decode(ids or [], vocabulary) for ids in batch.column("token_ids").to_pylist()]
                yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every text: doc_id, token_ids, n_tokens, decodes_exactly.

    NULL and empty texts have no ids. Every row gives one row; repeated ids and
    extra columns make no difference. ``decodes_exactly`` tells that decoding
    the ids gave the text again. ``model_file`` is read on the driver.
    """
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        _encoder(read_model(model_file or default_model())),
        "doc_id long, token_ids array<int>, n_tokens int, decodes_exactly boolean",
    )


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The texts of ``token_ids``: doc_id, text. NULL ids give an empty text."""
    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", F.col("token_ids").cast("array<int>")).mapInArrow(
        _decoder(read_model(model_file or default_model())), "doc_id long, text string"
    )
