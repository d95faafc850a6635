"""Find phrases whose words occur together more often than apart, by SETM relational mining.

SETM keeps, for each phrase length, a relation of all places where a frequent
phrase occurs. Joining it with itself at the next position of the same piece
gives the places of phrases one word longer; these are counted by group, and
only places of frequent groups stay for the next length.

The relation is stored in blocks of whole texts, one row each, with the places
in text order. So the merge join compares neighbours within a row and moves no
data, and what Spark shuffles are one count per block and phrase. A phrase is
named by the first block and place that hold it, which is exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.hashing import blocks, text_bytes
from storelens.session import drop_staged, ship_package, stage_table

BLOCK_BYTES = 8 << 20
BLOCKS_A_TASK = 1 << 12  # numbers set aside for the blocks of one task, 32 GB of text

# All characters that end a piece are read as commas, tabs as spaces, A-Z as a-z.
_READ_AS = bytearray(range(256))
_READ_AS[0x41:0x5B] = range(0x61, 0x7B)
for _byte in b".;:!?\n\v\f\r":
    _READ_AS[_byte] = ord(",")
_READ_AS[ord("\t")] = ord(" ")
_READ_AS = bytes(_READ_AS)

COUNTS = "block long, index int, first long, last long, count long"


class WordNumbers(dict):
    """Numbers the words of one language from 1 in order of appearance, in a list shared by all languages."""

    def __init__(self, lang: str, terms: list[tuple[str, bytes]]):
        self.lang, self.terms = lang, terms
        self[b","] = 0

    def __missing__(self, word: bytes) -> int:
        self.terms.append((self.lang, word))
        self[word] = len(self.terms)
        return len(self.terms)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its words by number, 0 between pieces, and what the numbers stand for."""
    block = TaskContext.get().partitionId() * BLOCKS_A_TASK
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        for begin, end in blocks(bounds, BLOCK_BYTES):
            terms: list[tuple[str, bytes]] = []
            numbers: dict[str, WordNumbers] = {}
            codes = [np.zeros(0, np.int32)]
            for i in range(begin, end):
                text = data[bounds[i] : bounds[i + 1]].tobytes().translate(_READ_AS)
                known = numbers.get(langs[i])
                if known is None:
                    known = numbers[langs[i]] = WordNumbers(langs[i], terms)
                codes.append(np.fromiter(map(known.__getitem__, text.replace(b",", b" , ").split()), np.int32))
                codes.append(np.zeros(1, np.int32))
            places = np.concatenate(codes)
            counts = np.bincount(places, minlength=len(terms) + 1)[1:]
            rows = pa.StructArray.from_arrays(
                [
                    pa.array([lang for lang, _ in terms], pa.string()),
                    pa.array([word for _, word in terms], pa.binary()).cast(pa.string()),
                    pa.array(counts, pa.int64()),
                ],
                ["lang", "word", "count"],
            )
            yield pa.record_batch(
                [pa.array([block], pa.int64()), _one_list(pa.array(places)), _one_list(rows)], ["block", "codes", "terms"]
            )
            block += 1


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _neighbours(codes: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge-join the places of a block with their next places.

    Returns the places where a frequent phrase is followed by another, the
    number of the joined phrase at each, and for every such phrase the names of
    its parts and how often it occurs.
    """
    frequent = names[codes] != 0
    places = np.flatnonzero(frequent[:-1] & frequent[1:])
    joined = codes[places].astype(np.int64) * len(names) + codes[places + 1]
    groups, number, counts = np.unique(joined, return_inverse=True, return_counts=True)
    return places, number, names[groups // len(names)], names[groups % len(names)], counts


def _relation(row: pa.Table | pa.RecordBatch, i: int = 0) -> tuple[np.ndarray, np.ndarray]:
    return tuple(row.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("codes", "names"))


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.column("block").to_pylist()):
            _, _, first, last, counts = _neighbours(*_relation(batch, i))
            yield pa.record_batch(
                [
                    pa.array(np.full(len(first), block, np.int64)),
                    pa.array(np.arange(1, len(first) + 1, dtype=np.int32)),
                    pa.array(first),
                    pa.array(last),
                    pa.array(counts.astype(np.int64)),
                ],
                ["block", "index", "first", "last", "count"],
            )


def _name_phrases(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
    """Keep a block's places of frequent phrases: ``codes`` point into ``names``, 0 is none."""
    if not len(occurrences) or not len(frequent):
        codes, names = np.zeros(0, np.int32), np.zeros(1, np.int64)
    else:
        if "names" in occurrences.column_names:
            before, names = _relation(occurrences)
            places, number, first, _, _ = _neighbours(before, names)
            codes = np.zeros(len(before), np.int32)
            codes[places] = number + 1
            size = len(first) + 1
        else:
            codes = occurrences.column("codes")[0].values.to_numpy()
            size = int(codes.max(initial=0)) + 1
        index = frequent.column("index").to_numpy()
        new_code = np.zeros(size, np.int32)
        new_code[index] = np.arange(1, len(index) + 1)
        codes, names = new_code[codes], np.concatenate([[0], frequent.column("name").to_numpy()])
    block = (occurrences if len(occurrences) else frequent).column("block")[:1].combine_chunks()
    return pa.table([block, _one_list(pa.array(codes)), _one_list(pa.array(names))], ["block", "codes", "names"])


def _frequent(counts: DataFrame, phrase: list[str], min_count: int) -> DataFrame:
    """The counts of frequent phrases, with their total and their name: the first place that holds them."""
    same = Window.partitionBy(*phrase)
    place = F.shiftleft(F.col("block"), 31) + F.col("index")
    return (
        counts.withColumn("place", place)
        .withColumn("total", F.sum("count").over(same))
        .withColumn("name", F.min("place").over(same))
        .where(F.col("total") >= min_count)
    )


def _occurrences_of(frequent: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Semi-join the occurrence relation with the frequent phrases and store it."""
    named = frequent.select("block", "index", "name")
    kept = occurrences.groupBy("block").cogroup(named.groupBy("block"))
    return stage_table(
        kept.applyInArrow(_name_phrases, "block long, codes array<int>, names array<long>"),
        "phrase-places",
        large_rows=True,
    )


def _longer(counts: DataFrame, parts: DataFrame) -> DataFrame:
    """Describe phrases by those that hold all words but the last, and all but the first."""
    first = parts.select(
        F.col("name").alias("first"), "lang", F.col("phrase").alias("start"), F.concat("heads", F.array("total")).alias("heads")
    )
    last = parts.select(F.col("name").alias("last"), "end", F.concat("tails", F.array("total")).alias("tails"))
    joined = counts.join(first, "first").join(last, "last")
    return joined.withColumn("phrase", F.concat_ws(" ", "start", "end")).drop("start")


def _worst_cut() -> Column:
    """The cut into two parts that scores lowest: (score, words before it, count of both parts)."""

    def cut(words: Column) -> Column:
        left = F.element_at("heads", words.cast("int"))
        right = F.element_at("tails", (F.size("tails") + 1 - words).cast("int"))
        return F.struct(left.alias("l"), right.alias("r"), words.alias("words"))

    def scored(c: Column) -> Column:
        whole = F.col("total").cast("decimal(16,0)")
        product = c["l"].cast("decimal(16,0)") * c["r"].cast("decimal(16,0)")
        score = F.call_function("div", whole * whole * F.lit(1000000).cast("decimal(7,0)"), product)
        return F.struct(score.alias("score"), c["words"].alias("words"), c["l"].alias("l"), c["r"].alias("r"))

    return F.array_min(F.transform(F.transform(F.sequence(F.lit(1), F.size("heads")), cut), scored))


def collocations(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are cut into pieces at punctuation and line ends, A-Z count as a-z. A
    phrase of two to ``max_words`` words that occurs ``min_count`` times or more
    scores a million times its count squared over the counts of its two parts,
    at the cut where that is lowest. It is left out where a longer phrase around
    it has ``covered_percent`` of its count or more.

    Returns the first ``top`` phrases per language: lang, rank, phrase, its
    count ``a``, those of its parts ``l`` and ``r``, all words of the language
    ``n``, and score. NULL texts are empty, documents without a language are
    taken together as ``und``. Repeated rows count each time, phrases of equal
    score and count rank by their bytes, other columns make no difference, and
    an empty table gives no rows.
    """
    if max_words < 2:
        raise ValueError("a phrase has two words or more")
    ship_package(documents.sparkSession)
    read = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _read_blocks, "block long, codes array<int>, terms array<struct<lang:string,word:string,count:long>>"
    )
    texts = stage_table(read, "phrase-words", large_rows=True)
    words = texts.select("block", F.posexplode("terms").alias("index", "term")).select(
        "block", (F.col("index") + 1).alias("index"), "term.*"
    )
    all_words = words.groupBy("lang").agg(F.sum("count").alias("n"))
    known_by_word = F.when(F.col("name") == F.col("place"), F.col("word")).alias("word")
    frequent = stage_table(
        _frequent(words, ["lang", "word"], min_count).select("block", "index", "name", "total", "lang", known_by_word),
        "frequent-words",
    )
    nothing = F.array().cast("array<long>")
    phrases = frequent.where("word is not null").select(
        "name", "total", "lang", F.col("word").alias("phrase"), F.col("word").alias("end"), nothing.alias("heads"), nothing.alias("tails")
    )
    places = _occurrences_of(frequent, texts.select("block", "codes"))

    found = []
    for length in range(2, max_words + 1):
        counts = places.mapInArrow(_count_neighbours, COUNTS)
        if length < max_words:
            kept = stage_table(
                _frequent(counts, ["first", "last"], min_count).select(
                    "block", "index", "name", "total", "first", "last", (F.col("name") == F.col("place")).alias("named_here")
                ),
                "frequent-phrases",
            )
            longer, shorter_places = kept.where("named_here").select("name", "total", "first", "last"), places
            places = _occurrences_of(kept, places)
            drop_staged(shorter_places)
        else:
            totals = counts.groupBy("first", "last").agg(F.sum("count").alias("total"))
            longer = totals.where(F.col("total") >= min_count).withColumn("name", F.lit(None).cast("long"))
        phrases = stage_table(_longer(longer, phrases), "phrases")
        found.append(phrases)
    drop_staged(places)

    candidates = []
    for phrases, longer in zip(found, [*found[1:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("first", "last")).alias("name"), "total")
            around = around.groupBy("name").agg(F.max("total").alias("around"))
            covered = 100 * F.col("around") >= covered_percent * F.col("total")
            phrases = phrases.join(around, "name", "left").where(~F.coalesce(covered, F.lit(False)))
        candidates.append(phrases.select("lang", "phrase", F.col("total").alias("a"), _worst_cut().alias("cut")))
    scored = candidates[0]
    for more in candidates[1:]:
        scored = scored.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(all_words, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
