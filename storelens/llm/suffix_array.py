"""Repeated byte strings, found as intervals of an enhanced suffix array.

A shard sorts the suffixes of its segments and notes how many bytes each has in
common with the one before. One scan with a stack turns these numbers into a
tree of intervals: each is a string with all its occurrences, and intervals
inside it are longer strings that fewer of them share. A string is a maximal
repeat if its occurrences also differ in the byte before them. Every repeated
window lies inside a maximal repeat with the same occurrences, so these alone
tell which bytes a document with a smaller id has too.

Most repeats go on to the left: all their occurrences follow the same byte.
Neither such a string nor a longer one that starts with it is maximal, so only
the others need sorting beyond their first window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from storelens.llm.passages import Passages, Segments, without_repeated_passages

WINDOW = 50
PIECE = 64  # windows; longer segments, which are periodic, are read in pieces of this many


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats: number i is ``length[i]`` bytes long and starts at ``places[first[i] : last[i]]``."""

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    places: np.ndarray


def common_prefixes(columns: list[np.ndarray]) -> np.ndarray:
    """Bytes that each string shares with the one before it; ``columns`` hold eight bytes each."""
    common = np.zeros(max(0, len(columns[0]) - 1), dtype=np.int64)
    equal = np.ones(len(common), dtype=bool)
    for column in columns:
        differ = column[1:] ^ column[:-1]
        leading = sum((differ < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(8))
        common += np.where(equal, leading, 0)
        equal &= differ == 0
    return common


def intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Every interval of the tree as its length, first string and the string after its last."""
    stack = [(0, 0)]
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack[-1][0] > length:
            deeper, first = stack.pop()
            yield deeper, first, i + 1
        if stack[-1][0] < length:
            stack.append((length, first))


def eight_bytes(data: np.ndarray, at: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as one number that sorts like them, with zeros beyond ``room`` bytes."""
    beyond = (8 * (8 - np.clip(room, 1, 8))).astype(np.uint64)
    return np.where(room > 0, data[at] >> beyond << beyond, np.uint64(0))


def maximal_repeats(texts: list[bytes], window: int) -> Repeats:
    """Maximal repeats of at least ``window`` bytes; places count the windows of all texts in turn."""
    lengths = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts) + bytes(window + PIECE + 16), np.uint8)
    data = raw.astype(np.uint64)
    for width in (1, 2, 4):
        data = data[:-width] << np.uint64(8 * width) | data[width:]
    n = lengths - window + 1
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum(lengths) - lengths, n) + number
    before = np.where(number % PIECE, raw[at - 1].astype(np.int16), -1)

    def extends_differently(order: np.ndarray) -> np.ndarray:
        """Whether the byte before each string differs from that before the last; a piece's start differs from all."""
        byte = before[order]
        return (byte[1:] != byte[:-1]) | (byte[1:] < 0)

    columns = [eight_bytes(data, at + i, np.full(len(at), window - i)) for i in range(0, window, 8)]
    order = np.lexsort(columns[::-1])
    opens = np.append(0, np.flatnonzero(common_prefixes([c[order] for c in columns]) < window) + 1)
    sizes = np.diff(np.append(opens, len(order)))
    differs = np.append(False, extends_differently(order))
    differs[opens] = False
    diverse = np.logical_or.reduceat(differs, opens)
    group, order = np.repeat(np.arange(len(opens)), sizes * diverse), order[np.repeat(diverse, sizes)]

    room = np.minimum(np.repeat(n, n)[order] - number[order], PIECE - number[order] % PIECE) - 1
    columns = [eight_bytes(data, at[order] + window + i, room - i) for i in range(0, PIECE, 8)]
    finer = np.lexsort([room, *columns[::-1], group])
    order, group, room = order[finer], group[finer], room[finer]
    common = window + np.minimum(common_prefixes([c[finer] for c in columns]), np.minimum(room[1:], room[:-1]))
    common[group[1:] != group[:-1]] = 0
    length, first, last = np.array(list(intervals(common)), dtype=np.int64).reshape(-1, 3).T
    differing = np.append(0, np.cumsum(extends_differently(order)))
    maximal = differing[last - 1] > differing[first]
    return Repeats(length[maximal], first[maximal], last[maximal], order)


def repeats_other_document(segments: Segments, what: Passages) -> np.ndarray:
    """For each window of the segments, whether a smaller document has it too."""
    ids, _, texts = segments
    owner = np.repeat(ids, [len(t) - what.window + 1 for t in texts])
    repeats = maximal_repeats(texts, what.window)
    document = owner[repeats.places]
    reach = np.zeros(len(document), dtype=np.int64)  # windows from each place on that a smaller document has
    for length in np.unique(repeats.length):  # repeats of one length do not overlap, and longer ones lie inside
        one = repeats.length == length
        first, size = repeats.first[one], (repeats.last - repeats.first)[one]
        begin = np.cumsum(size) - size
        member = np.arange(size.sum()) + np.repeat(first - begin, size)
        smallest = np.minimum.reduceat(document[member], begin)
        reach[member[document[member] > np.repeat(smallest, size)]] = length - what.window + 1
    places, reach = repeats.places[reach > 0], reach[reach > 0]
    edges = np.bincount(places, minlength=len(owner) + 1) - np.bincount(places + reach, minlength=len(owner) + 1)
    return np.cumsum(edges[:-1]) > 0


REPEATED_BYTES = Passages(by_words=False, window=WINDOW, gram=18, within_document=False, find=repeats_other_document)


def without_repeated_substrings(documents: DataFrame) -> DataFrame:
    """Remove each byte inside a string of ``WINDOW`` bytes that a document with a smaller id has too.

    Texts count as UTF-8; NULL counts as empty. Documents without an id count
    as last; rows that share an id are one document; extra columns are
    ignored. See ``without_repeated_passages`` for the result.
    """
    return without_repeated_passages(documents, REPEATED_BYTES)
