"""Vectorised hashing of words and word sequences in UTF-8 texts.

Everything here runs inside Spark tasks on one Arrow batch at a time. A word
is hashed from its bytes, a sequence of words from its words' hashes, so runs
of white space between words make no difference. All hashes are unsigned
64-bit; callers that need certainty compare the words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of an Arrow string array and each text's bounds.

    A NULL text counts as empty. Nothing is copied when the array has no NULLs.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type) and not pa.types.is_large_binary(texts.type):
        width = np.int32
    else:
        width = np.int64
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=width, count=len(texts) + 1, offset=texts.offset * width().itemsize)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds.astype(np.int64)


def blocks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``limit`` bytes; a longer text stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of non-separators within one text.

    ``bounds`` are the texts' limits in ``data``; a word never runs on from one
    text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separator[data]
    edge = np.flatnonzero(np.diff(inside))
    starts, ends = edge[0::2], edge[1::2]
    cut = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's bytes, independent of where the word stands."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, side="right"))
        last = max(last, first + 1)
        s, e = starts[first:last], ends[first:last]
        base = s[0]
        part = data[base : e[-1]]
        # position inside the word, counted from its start
        offset = np.arange(len(part), dtype=np.int64)
        begin = np.zeros(len(part), dtype=np.int64)
        begin[s - base] = s - base
        np.maximum.accumulate(begin, out=begin)
        offset -= begin
        scale = powers(int((e - s).max()) + 1)
        # bytes between words take part in no word: their term is dropped below
        terms = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[part] * scale[np.minimum(offset, len(scale) - 1)], out=terms[1:])
        out[first:last] = mix(terms[e - base] - terms[s - base] + (e - s).astype(np.uint64))
        first = last
    return out


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1024), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[int(base)] = np.multiply.accumulate(steps)
    return known


def powers(n: int) -> np.ndarray:
    """The first n powers, or more, of an odd number modulo 2**64."""
    return _powers(_ODD, n)


def inverse_powers(n: int) -> np.ndarray:
    """The numbers that undo a multiplication with ``powers``."""
    return _powers(_INVERSE, n)


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by its first index.

    A run's sum, each value times a power of its place in the run, is taken
    from running sums over all values, so long runs cost no more than short ones.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[1 : len(values) + 1], out=total[1:])
    return mix((total[length:] - total[:n]) * inverse_powers(n)[:n] + np.uint64(length))
