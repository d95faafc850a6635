"""Remove lines that repeat an earlier line of the corpus, but for one word.

Two lines are near copies when at most one word has to be put in, taken out or
replaced to make them equal. A line's deletion neighbourhood is the line and
all its variants that lack one word; near copies share a variant. These travel
as hashes, which also hold where the word was missing. So variants only meet
that lie one edit apart: either both lines lack a word at the same place, or one
of them is whole. A word that moved takes two edits, and both lines stay.

One variant for every word would multiply the corpus, so lines are narrowed
down first. Near copies agree in their first half or in their second (see
``line_halves``). Only different lines that share a half get variants, for the
words of the other half, and once for all their copies.

Every hash is confirmed by a second one from other word codes: at the scale of
10**12 lines, 64 bits alone would meet by chance. A line found in a third of all
documents costs one row per task, and no pairs of lines are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.hashing import LOWER_ASCII, blocks, inverse_powers, mix, powers, text_bytes, word_hashes, words
from storelens.llm.rows import join_likely, mark_likely_rows, row_key
from storelens.session import drop_staged, ship_package, stage_table

MIN_WORDS = 5


class Lines:
    """The lines in ``data``: text index, number in the text, first word (``bound``) and number of words."""

    def __init__(self, data: np.ndarray, limits: np.ndarray):
        starts, ends = words(data, limits)
        feeds = np.flatnonzero(data == 10)
        line_starts = np.concatenate([limits[:-1], feeds + 1])
        text = np.concatenate([np.arange(len(limits) - 1), np.searchsorted(limits, feeds, side="right") - 1])
        order = np.lexsort((line_starts, text))
        line_starts, self.text = line_starts[order], text[order]
        self.number = np.arange(len(text)) - np.searchsorted(self.text, self.text)
        self.bound = np.append(np.searchsorted(starts, line_starts), len(starts))
        self.n_words = np.diff(self.bound)
        codes = word_hashes(data, starts, ends)
        self.sums = [self._sums(codes), self._sums(mix(~codes))]

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(len(codes) + 1)[: len(codes)], out=total[1:])
        return total

    def part(self, low: np.ndarray, high: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words from low to high as a sequence, wherever they stand."""
        total = self.sums[which]
        return (total[high] - total[low]) * inverse_powers(len(total))[low]

    def without(self, line: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each line less its words from low to high."""
        first, last = self.bound[line], self.bound[line + 1]
        up = powers(len(self.sums[0]))[low - first]
        return tuple(mix(self.part(first, low, i) + up * self.part(high, last, i)) for i in range(2))


def line_halves(lines: Lines, line: np.ndarray) -> np.ndarray:
    """Four keys for each line; lines that one edit makes equal share one.

    Of m words, the first m // 2 are one half and the others the second. A
    replaced word leaves one half of both lines as it is. Where a line has a
    word more than m, taking it out leaves its first m // 2 words or its last
    ones, so each line also has the keys of lines one word shorter.
    """
    first, last = lines.bound[line], lines.bound[line + 1]
    keys = []
    for words_left in (last - first, last - first - 1):
        half = words_left // 2
        for second, low, high in ((0, first, first + half), (1, last - words_left + half, last)):
            keys.append(mix(mix(lines.part(low, high)) + (2 * words_left + second).astype(np.uint64)))
    return np.stack(keys, axis=1)


REPLACED, WHOLE, SHORTENED = range(3)


def variants(lines: Lines, line: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """The variants of lines that share a half, given by its number in ``line_halves``.

    Returns for each variant the index of its line in ``line``, what it is, and
    two hashes: equal for lines that lack a word at the same place, and for a
    whole line and one that was shortened to it.
    """
    n = lines.n_words[line]
    shorter = shared >= 2
    half = (n - shorter) // 2
    begin, end = np.where(shared % 2, 0, half), np.where(shared % 2, half, n)
    count = end - begin
    of = np.repeat(np.arange(len(line)), count)
    gap = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
    whole = np.flatnonzero(~shorter)
    kind = np.concatenate([np.where(shorter[of], SHORTENED, REPLACED), np.full(len(whole), WHOLE)])
    place = np.concatenate([np.where(shorter[of], 0, gap + 1), np.zeros(len(whole), np.int64)])
    width = np.concatenate([np.ones(len(of), np.int64), np.zeros(len(whole), np.int64)])
    of, gap = np.concatenate([of, whole]), np.concatenate([gap, np.zeros(len(whole), np.int64)])
    low = lines.bound[line[of]] + gap
    return of, kind.astype(np.int8), *(mix(h + place.astype(np.uint64)) for h in lines.without(line[of], low, low + width))


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, Lines]]:
    """The lines of a batch's texts in blocks, each with its first text."""
    raw, bounds = text_bytes(batch.column("text"))
    for first, last in blocks(bounds):
        yield first, Lines(LOWER_ASCII[raw[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first])


def _places(batch: pa.RecordBatch, first: int, lines: Lines, line: np.ndarray) -> list[pa.Array]:
    return [batch.column("row").take(pa.array(first + lines.text[line])), pa.array(lines.number[line], pa.int32())]


def _longs(*hashes: np.ndarray) -> list[pa.Array]:
    return [pa.array(h.view(np.int64)) for h in hashes]


def _line_keys(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, lines in _read(batch):
                line = np.flatnonzero(lines.n_words >= min_words)
                hashes = lines.without(line, lines.bound[line], lines.bound[line])
                halves = line_halves(lines, line)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(line) + 1) * halves.shape[1], pa.int32()), *_longs(halves.ravel()))
                yield pa.record_batch(
                    [*_places(batch, first, lines, line), *_longs(*hashes), lists], ["row", "line", "key", "check", "halves"]
                )

    return run


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch.column("wanted")
        text_of = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        number, shared = (wanted.flatten().field(name).to_numpy() for name in ("line", "half"))
        for first, lines in _read(batch):
            begin = np.searchsorted(lines.text, np.arange(lines.text[-1] + 1))
            here = (text_of >= first) & (text_of < first + len(begin))
            chosen = begin[text_of[here] - first] + number[here]
            of, kind, keys, checks = variants(lines, chosen, shared[here])
            whole = lines.without(chosen, lines.bound[chosen], lines.bound[chosen])
            row, at = _places(batch, first, lines, chosen[of])
            yield pa.record_batch(
                [row.field("doc_id"), at, *_longs(*(h[of] for h in whole)), pa.array(kind), *_longs(keys, checks)],
                ["doc_id", "line", "key", "check", "kind", "variant", "variant_check"],
            )


ROW = "row struct<doc_id: bigint, text_hash: bigint>"
LAST_ID = 2**63 - 1


def _place(doc_id: str) -> Column:
    return F.struct(F.coalesce(doc_id, F.lit(LAST_ID)).alias("doc_id"), "line")


def _near_earlier_lines(texts: DataFrame, different: DataFrame) -> DataFrame:
    """Keys of the different lines that are near copies of an earlier one, each judged by its first place."""
    halves = different.select("first.row", "first.line", F.posexplode("halves").alias("half", "shared"))
    # two lines that are both one word longer than what they share are two edits apart
    shared = halves.groupBy("shared").agg(F.count("*").alias("n"), F.min("half").alias("least")).where("n > 1 and least < 2")
    shared = stage_table(shared.select("shared"), "shared-halves")
    wanted = join_likely(halves, shared, "shared").groupBy("row").agg(F.collect_list(F.struct("line", "half")).alias("wanted"))
    wanted = stage_table(wanted, "close-lines")
    near = stage_table(
        join_likely(texts, wanted, "row")
        .mapInArrow(_variants, "doc_id long, line int, key long, check long, kind byte, variant long, variant_check long")
        .withColumn("place", _place("doc_id"))
        .drop("doc_id", "line"),
        "line-variants",
    )
    drop_staged(shared, wanted)
    same = ["variant", "variant_check"]
    earliest = [F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(f"earliest_{kind}") for kind in range(3)]
    first = near.groupBy(*same).agg(F.count("*").alias("n"), *earliest).where("n > 1").drop("n")
    first = stage_table(first, "shared-variants")
    other = F.when(F.col("kind") == WHOLE, F.col(f"earliest_{SHORTENED}"))
    other = other.when(F.col("kind") == SHORTENED, F.col(f"earliest_{WHOLE}")).otherwise(F.col(f"earliest_{REPLACED}"))
    later = join_likely(near, first, *same).where(F.col("place") > other)
    gone = stage_table(later.select("key", "check").distinct(), "near-lines")
    drop_staged(near, first)
    return gone


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: row (see ``row_key``) and its sorted line numbers, counted from 0.

    A line goes if any earlier line, by document id and line number, is a near
    copy; lines are judged on the input, not on what is left. Lines of fewer
    than ``min_words`` words stay. Documents without an id count as last.
    """
    ship_package(documents.sparkSession)
    texts, same = documents.select(row_key(), "text"), ["key", "check"]
    lines = stage_table(
        texts.mapInArrow(_line_keys(min_words), f"{ROW}, line int, key long, check long, halves array<long>"), "lines"
    )
    place = F.struct(F.coalesce("row.doc_id", F.lit(LAST_ID)).alias("doc_id"), "line", "row")
    different = lines.groupBy(*same).agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.any_value("halves").alias("halves")
    )
    different = stage_table(different, "different-lines")
    # a line's first copy stands for all: what is earlier than that is earlier than any
    gone = _near_earlier_lines(texts, different)
    copied = different.where("copies > 1").select(*same, F.struct("first.doc_id", "first.line").alias("first"))
    judged = stage_table(copied.join(gone.withColumn("near", F.lit(True)), same, "full"), "repeated-keys")
    found = join_likely(lines.drop("halves"), judged, *same).where(F.col("near") | (_place("row.doc_id") > F.col("first")))
    found = stage_table(found.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("lines")), "repeated-lines")
    drop_staged(lines, different, gone, judged)
    return found


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with the repeated lines cut out of their texts.

    Returns the same rows and columns, and a last column ``removed_lines`` with
    the number of lines cut. NULL texts stay NULL; a text may become empty.
    """
    counted = [c for c in documents.columns if c != "removed_lines"]
    packed = documents.select(row_key(), F.struct(*counted).alias("document"))
    found = repeated_lines(documents, min_words)
    marked = mark_likely_rows(packed, found)
    lines = F.split("document.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("lines", i)), "\n")
    cut = marked.where("likely").join(found, "row", "left").withColumn(
        "document", F.col("document").withField("text", F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(kept))
    )
    whole = marked.where("not likely").select("document.*", F.lit(0).alias("removed_lines"))
    return cut.select("document.*", F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines")).union(whole)
