"""Repeated runs of words, found by backward search in a compressed full-text index.

The index of a shard is an FM-index: the order of all suffixes, and for each of
them the symbol before it, held in a wavelet matrix that counts any symbol up
to any place. A symbol is a block of ``BLOCK`` words, and the symbol before a
suffix is the block that ends where the suffix begins, so a window of twenty
words takes four steps of backward search instead of twenty. Each step narrows
the range of suffixes that start with the part of the window read so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from storelens.llm.hashing import sequence_hashes, word_hashes, words
from storelens.llm.passages import Passages, Segments, without_repeated_passages

WINDOW = 20
BLOCK = 5


class WaveletMatrix:
    """Symbols 0..n-1 in an order, as bit vectors with counts for every 64 bits."""

    def __init__(self, symbols: np.ndarray, n: int):
        self.bits, self.counts, self.zeros = [], [], []
        self.levels = max(1, int(n - 1).bit_length())
        for level in reversed(range(self.levels)):
            one = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(one, np.zeros(64 - len(one) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.zeros.append(len(one) - int(one.sum()))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the next ``symbol`` from place ``end`` on stands when all are sorted by ``levels`` bits."""
        for level, bits, counts, zeros in zip(reversed(range(self.levels)), self.bits, self.counts, self.zeros, strict=True):
            block = end >> 6
            below = bits[block] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[block] + np.bitwise_count(below)
            end = np.where(symbol >> level & 1, zeros + ones, end - ones)
        return end

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before place ``end``."""
        return self.place(symbol, end) - self.place(symbol, np.zeros_like(end))


def repeats_earlier(segments: Segments, what: Passages) -> np.ndarray:
    """For each window of the segments, whether its words also start earlier in the shard."""
    texts = segments[2]
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.cumsum([0, *map(len, texts)])
    starts, ends = words(data, limits)
    first = np.searchsorted(starts, limits)
    blocks = sequence_hashes(word_hashes(data, starts, ends), BLOCK)
    _, symbol = np.unique(blocks, return_inverse=True)
    n = int(symbol.max()) + 1
    steps = what.window // BLOCK
    # every word opens a suffix; blocks that would leave their segment end it
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    padded = np.full(len(starts) + what.window, n, dtype=np.int64)
    padded[: len(symbol)] = symbol
    padded[: len(starts)][room < BLOCK] = n
    at = np.arange(len(starts))
    order = np.lexsort([np.where(room >= BLOCK * (i + 1), padded[at + BLOCK * i], n) for i in reversed(range(steps))])
    own = padded[: len(starts)]
    before = np.where(np.append(np.repeat(first[:-1], np.diff(first)), 0)[order] <= order - BLOCK, own[order - BLOCK], n)
    index = WaveletMatrix(before, n + 1)
    smaller = np.append(0, np.cumsum(np.bincount(own, minlength=n + 1)))

    window = np.flatnonzero(room >= what.window)
    last = own[window + BLOCK * (steps - 1)]
    low, high = smaller[last], smaller[last + 1]
    for i in reversed(range(steps - 1)):
        one = own[window + BLOCK * i]
        base = smaller[one] - index.place(one, np.zeros_like(one))
        low, high = base + index.place(one, low), base + index.place(one, high)
    # suffixes are numbered by document and place, so the least number is the earliest
    opens, one = np.unique(low, return_index=True)
    ranges = np.stack([opens, high[one]], axis=1).ravel()
    earliest = np.minimum.reduceat(np.append(order, len(order)), ranges)[::2]
    return earliest[np.searchsorted(opens, low)] < window


REPEATED_WORDS = Passages(by_words=True, window=WINDOW, gram=6, within_document=True, find=repeats_earlier)


def without_repeated_word_runs(documents: DataFrame) -> DataFrame:
    """Remove each word inside a run of ``WINDOW`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Words are kept as they are and joined by one space. NULL and
    empty texts have no words; documents without an id count as last; repeated
    rows count as one document; extra columns are ignored. See
    ``without_repeated_passages`` for the result.
    """
    return without_repeated_passages(documents, REPEATED_WORDS)
