"""Find passages that repeat earlier text, with one small index per shard of the text.

A passage is a window of a fixed number of symbols (words or bytes). Windows
are sent to shards by content: each goes by the smallest hash among its runs of
a few symbols, so equal windows always meet, and neighbouring windows mostly
stay together as one segment. Steps:

1. Hash every text and count the segments' keys. A key that occurs once cannot
   belong to a repeated window, so most text is ruled out before any of it moves.
2. Cut the remaining segments out of their texts and sort them by key.
3. Build an index over a few keys at a time and look every window up in it.
   Segments of a key with very many places would not fit in one index. Their
   windows are hashed one by one instead, and an aggregate finds the earliest
   place of each, so a passage that every document quotes costs one row per task.
4. Bring the windows found back to their documents and cut the texts.

Documents that copy an earlier text as a whole are settled first, so that large
groups of copies cost one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.hashing import BYTE_CODES, blocks, mix, sequence_hashes, text_bytes, word_hashes, words
from storelens.llm.rows import mark_likely_rows, row_key
from storelens.session import drop_staged, ship_package, stage_table

SHARD_BYTES = 2_000_000
COMMON_PLACES = 10_000  # a key with more places is too common for one index
LAST_ID = 2**63 - 1

Segments = tuple[np.ndarray, np.ndarray, list[bytes]]
"""Document ids, first windows and texts of segments, in the order of documents and windows."""


@dataclass(frozen=True)
class Passages:
    """What a passage is, and how a shard finds the repeated ones.

    ``find`` gets segments and returns, for each window of all segments in
    turn, whether it repeats an earlier one.
    """

    by_words: bool
    window: int
    gram: int
    within_document: bool
    find: Callable[[Segments, Passages], np.ndarray]

    def symbols(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every symbol, and each text's first symbol."""
        if self.by_words:
            starts, ends = words(data, limits)
            return starts, ends, np.searchsorted(starts, limits)
        starts = np.arange(len(data))
        return starts, starts + 1, limits

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return word_hashes(data, starts, ends) if self.by_words else BYTE_CODES[data]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def segments(hashes: np.ndarray, first: np.ndarray, what: Passages) -> tuple[np.ndarray, ...]:
    """Every run of windows with one key: its text, first window, number of windows, key and places.

    Places are how much the run adds to the number of places with its key; a
    key with one place belongs to no repeated window.
    """
    lengths = np.diff(first)
    inside = np.zeros(len(hashes) + 1, dtype=np.int8)
    long = lengths >= what.window
    inside[first[:-1][long]] = 1
    inside[first[1:][long] - what.window + 1] = -1
    inside = np.cumsum(inside[: max(0, len(hashes) - what.window + 1)], dtype=np.int8).astype(bool)
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int8)
    grams, width = sequence_hashes(hashes, what.gram), what.window - what.gram + 1
    keys = sliding_minimum(grams, width)
    change = np.ones(len(keys) + 1, dtype=bool)
    change[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(change)
    start, count = at[:-1], np.diff(at)
    start, count = start[inside[start]], count[inside[start]]
    text = np.searchsorted(first, start, side="right") - 1
    places = np.ones(len(start), dtype=np.int8)
    if what.within_document:  # a segment can hold equal windows only if its smallest run of symbols stands in it twice
        length = count + width - 1
        begin = np.cumsum(length) - length
        place = np.arange(length.sum()) + np.repeat(start - begin, length)
        places += np.add.reduceat(grams[place] == np.repeat(keys[start], length), begin, dtype=np.int64) > 1
    else:  # a text counts once, however often it has a key
        order = np.lexsort((keys[start], text))
        again = (np.diff(text[order]) == 0) & (np.diff(keys[start][order]) == 0)
        places[order[1:][again]] = 0
    return text, start - first[text], count, mix(keys[start]), places


def _keys(what: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            for low, high in blocks(bounds):
                data, limits = raw[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
                starts, ends, first = what.symbols(data, limits)
                text, start, count, key, places = segments(what.hashes(data, starts, ends), first, what)
                yield pa.record_batch(
                    [
                        batch.column("row").take(pa.array(low + text)),
                        pa.array(start, pa.int32()),
                        pa.array(count, pa.int32()),
                        pa.array(key.view(np.int64)),
                        pa.array(places),
                    ],
                    ["row", "start", "count", "key", "places"],
                )

    return run


def _cut(what: Passages):
    """Cut the wanted segments out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            wanted = batch.column("wanted")
            for i in range(batch.num_rows):
                if not wanted[i].is_valid:
                    continue
                data = raw[bounds[i] : bounds[i + 1]]
                starts, ends, _ = what.symbols(data, np.array([0, len(data)]))
                parts = wanted[i].values
                start, count = parts.field("start").to_numpy(), parts.field("count").to_numpy()
                low, high = starts[start], ends[start + count + what.window - 2]
                whole = data.tobytes()
                yield pa.record_batch(
                    [
                        parts.field("key"),
                        batch.column("row").take(pa.array(np.full(len(start), i))),
                        parts.field("start"),
                        pa.array([whole[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
                    ],
                    ["key", "row", "start", "segment"],
                )

    return run


def _windows(what: Passages):
    """Two hashes of every window in the common segments of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            common = batch.column("common")
            for i in range(batch.num_rows):
                data = raw[bounds[i] : bounds[i + 1]]
                starts, ends, _ = what.symbols(data, np.array([0, len(data)]))
                hashes = what.hashes(data, starts, ends)
                start, count = (common[i].values.field(name).to_numpy().astype(np.int64) for name in ("start", "count"))
                window = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
                key, check = (sequence_hashes(h, what.window)[window].view(np.int64) for h in (hashes, mix(~hashes)))
                yield pa.record_batch(
                    [batch.column("row").take(pa.array(np.full(len(window), i))), pa.array(window, pa.int32()), pa.array(key), pa.array(check)],
                    ["row", "start", "key", "check"],
                )

    return run


def _merge(small: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in small:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _find(what: Passages):
    """Read segments sorted by key, and look up the windows of some whole keys at a time."""

    def shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        row = rows.column("row").combine_chunks()
        ids = row.field("doc_id").fill_null(LAST_ID).to_numpy()
        versions = row.field("text_hash").to_numpy()
        start = rows.column("start").to_numpy()
        order = np.lexsort((start, versions, ids))
        # rows that repeat a document as a whole bring their segments again
        place = np.stack([ids, versions, start], axis=1)[order]
        order = order[np.append(True, (place[1:] != place[:-1]).any(axis=1))]
        texts = rows.column("segment").to_pylist()
        first_of: dict[bytes, int] = {}
        copies, single = [], []
        for i in order.tolist():
            earlier = first_of.setdefault(texts[i], i)
            settled = earlier != i and (what.within_document or ids[earlier] != ids[i])
            (copies if settled else single).append(i)
        single = np.array(single)
        repeats = what.find((ids[single], start[single], [texts[i] for i in single]), what)
        sizes = np.array([n_windows(texts[i], what) for i in single])
        owner = np.repeat(np.arange(len(single)), sizes)
        window = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], repeats.astype(np.int8), [0]])))
        edge = np.unique(np.concatenate([edge, np.cumsum(sizes)[:-1]]))
        low, high = np.append(0, edge)[: len(edge) + 1], np.append(edge, len(repeats))
        full = high > low
        low, high = low[full], high[full]
        low, high = low[repeats[low]], high[repeats[low]]
        copies = np.array(copies, dtype=np.int64)
        found = np.concatenate([single[owner[low]], copies])
        yield pa.record_batch(
            [
                row.take(pa.array(found)),
                pa.array(np.concatenate([start[single[owner[low]]] + window[low], start[copies]]), pa.int32()),
                pa.array(np.concatenate([high - low, [n_windows(texts[i], what) for i in copies]]).astype(np.int32)),
            ],
            ["row", "start", "count"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            keys = batch.column("key").to_numpy()
            if size >= SHARD_BYTES and keys[0] != keys[-1]:
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                held[-1] = batch.slice(0, whole)
                yield from shard(pa.Table.from_batches(held).combine_chunks())
                held = [batch.slice(whole)]
                size = held[0].nbytes
        if held:
            yield from shard(pa.Table.from_batches(held).combine_chunks())

    return run


def n_windows(segment: bytes, what: Passages) -> int:
    n = len(segment) if not what.by_words else len(segment.split())
    return n - what.window + 1


def _strip(what: Passages):
    """Cut the passages found out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            spans, copy = batch.column("spans"), batch.column("is_copy").to_pylist()
            symbols, removed, runs, kept, digest = [], [], [], [], []
            for i in range(batch.num_rows):
                data = raw[bounds[i] : bounds[i + 1]]
                starts, ends, _ = what.symbols(data, np.array([0, len(data)]))
                out = np.zeros(len(starts) + 1, dtype=np.int64)
                if copy[i] and len(starts) >= what.window:
                    out[[0, -1]] = 1, -1
                elif spans[i].is_valid:
                    found = spans[i].values
                    start = found.field("start").to_numpy()
                    np.add.at(out, start, 1)
                    np.add.at(out, start + found.field("count").to_numpy() + what.window - 1, -1)
                gone = np.cumsum(out[:-1]) > 0
                symbols.append(len(starts))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                if what.by_words:
                    whole, left = data.tobytes(), np.flatnonzero(~gone)
                    text = b" ".join([whole[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist(), strict=True)])
                else:
                    text = data[~gone].tobytes()
                kept.append(text)
                digest.append(hashlib.sha256(text).hexdigest())
            yield pa.record_batch(
                [
                    batch.column("row").field("doc_id"),
                    pa.array(symbols, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(runs, pa.int64()),
                    pa.array(digest),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_symbols", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def _repeated_common_windows(texts: DataFrame, common: DataFrame, what: Passages) -> DataFrame:
    """Windows of common segments that repeat an earlier one: row, start and count, which is 1."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge(_windows(what)(batches))

    place = F.struct(F.coalesce("row.doc_id", F.lit(LAST_ID)).alias("doc_id"), "row.text_hash", "start")
    windows = stage_table(
        mark_likely_rows(texts, common).where("likely").drop("likely").join(common, "row")
        .mapInArrow(hashed, "row struct<doc_id: bigint, text_hash: bigint>, start int, key long, check long")
        .withColumn("place", place),
        "common-windows",
    )
    same = ["key", "check"]
    first = windows.groupBy(*same).agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("latest > earliest")
    later = "place > earliest" if what.within_document else "place.doc_id > earliest.doc_id"
    return windows.join(stage_table(first, "first-windows"), same).where(later).select("row", "start", F.lit(1).alias("count"))


def without_repeated_passages(documents: DataFrame, what: Passages) -> DataFrame:
    """Remove every symbol inside a window that occurs earlier.

    Returns one row per row of ``documents``: doc_id, n_symbols, n_removed,
    n_spans (runs of removed symbols), kept_sha256 and kept (the bytes left).
    """
    ship_package(documents.sparkSession)
    row = "row struct<doc_id: bigint, text_hash: bigint>"
    texts = documents.select(row_key(), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("row.doc_id", F.lit(LAST_ID))
    named = stage_table(texts.select("row", F.md5("text").alias("md5")), "text-digests")
    firsts = named.groupBy("md5").agg(F.min(place).alias("first_id"), F.max(place).alias("last_id")).where("last_id > first_id")
    copies = named.join(firsts, "md5").where(place > F.col("first_id")).select("row").distinct()
    marked = stage_table(copies.withColumn("is_copy", F.lit(True)), "copies")
    drop_staged(named)

    keyed = texts.join(marked, "row", "left_anti").mapInArrow(_keys(what), f"{row}, start int, count int, key long, places byte")
    shared = keyed.groupBy("key").agg(F.sum("places").alias("places")).where("places > 1")
    segment, is_common = F.struct("start", "count", "key"), F.col("shared.places") > COMMON_PLACES
    wanted = stage_table(
        keyed.drop("places")
        .join(shared.alias("shared"), "key")
        .groupBy("row")
        .agg(F.collect_set(F.when(~is_common, segment)).alias("wanted"), F.collect_set(F.when(is_common, segment)).alias("common")),
        "repeated-keys",
    )
    common = wanted.where(F.size("common") > 0).select("row", "common")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge(_cut(what)(batches))

    held = wanted.where(F.size("wanted") > 0).select("row", "wanted")
    found = (
        mark_likely_rows(texts, held).where("likely").drop("likely").join(held, "row")
        .mapInArrow(cut, f"key long, {row}, start int, segment binary")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_find(what), f"{row}, start int, count int")
    )
    if not common.isEmpty():
        found = found.union(_repeated_common_windows(texts, common, what))
    spans = stage_table(found.groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans")), "repeated-passages")
    drop_staged(wanted)
    judged = spans.join(marked, "row", "full")
    return (
        texts.join(judged, "row", "left")
        .select("row", "text", "spans", F.coalesce("is_copy", F.lit(False)).alias("is_copy"))
        .mapInArrow(
            _strip(what), "doc_id long, n_symbols long, n_removed long, n_spans long, kept_sha256 string, kept binary"
        )
    )
