"""Audit how far the sources of a corpus differ in their words, by ranked count cells.

A term's divergence depends only on how often it occurs in the source and in
the language as a whole. So terms are grouped into cells of equal counts, each
cell is valued once, and cells are ranked by value, adding up how many terms
they hold. Only terms of the cells that reach into the wanted ranks are then
listed, in the order of their bytes. All shares are whole billionths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.hashing import blocks, text_bytes
from storelens.session import ship_package, stage_table

BLOCK_BYTES = 16 << 20
CELLS_AT_ONCE = 1 << 20
WHOLE = 1_000_000_000  # the sum of all shares, before each is rounded down and one is added

# Terms are runs of letters and of all characters beyond ASCII; A-Z are read as a-z.
_READ_AS = bytearray(b" " * 128 + bytes(range(128, 256)))
for _letter in range(26):
    _READ_AS[0x41 + _letter] = _READ_AS[0x61 + _letter] = 0x61 + _letter
_READ_AS = bytes(_READ_AS)


class Numbers(dict):
    """Numbers whatever is looked up, in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term of a block of texts: its occurrences and its documents by language and source."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        groups = Numbers()
        group_of = [groups[pair] for pair in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())]
        names = list(groups)
        for begin, end in blocks(bounds, BLOCK_BYTES):
            terms = Numbers()
            found = []
            for i in range(begin, end):
                words = data[bounds[i] : bounds[i + 1]].tobytes().translate(_READ_AS).split()
                found.append(np.unique(np.fromiter(map(terms.__getitem__, words), np.int64), return_counts=True))
            sizes = [len(distinct) for distinct, _ in found]
            group = np.repeat(np.array(group_of[begin:end], np.int64), sizes)
            keys = group * max(len(terms), 1) + np.concatenate([distinct for distinct, _ in found])
            distinct, place, documents = np.unique(keys, return_inverse=True, return_counts=True)
            counts = np.zeros(len(distinct), np.int64)
            np.add.at(counts, place, np.concatenate([n for _, n in found]))
            group, term = np.divmod(distinct, max(len(terms), 1))
            texts = pa.array(list(terms), pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [
                    pa.array([lang for lang, _ in names], pa.string()).take(pa.array(group)),
                    pa.array([source for _, source in names], pa.string()).take(pa.array(group)),
                    texts.take(pa.array(term)),
                    pa.array(counts),
                    pa.array(documents.astype(np.int64)),
                ],
                ["lang", "source", "term", "count", "documents"],
            )


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(billion * (count + 1) / (total + terms)); decimals keep the product exact."""
    above = (count + 1).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + terms).cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q); a share is a billion at most, so the square fits 64 bits."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``share`` in NumPy, by long division in steps of a thousand, so that no product leaves 64 bits."""
    out, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _pair_sums(totals: dict[str, tuple[int, list[int]]]):
    """Sum the divergence of every two sources of a language over the given terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            entries = batch.column("sources")
            lengths = entries.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(langs)), lengths)
            source = entries.flatten().field("number").to_numpy()
            count = entries.flatten().field("count").to_numpy()
            for lang in set(langs):
                terms, group_totals = totals[lang]
                whole = np.array(group_totals, np.int64) + terms
                size = len(whole)
                total = sums.setdefault(lang, np.zeros((size, size), np.int64))
                rows = np.flatnonzero(langs == lang)
                step = max(1, CELLS_AT_ONCE // size)
                for first in range(0, len(rows), step):
                    part = rows[first : first + step]
                    begin, end = np.searchsorted(row, [part[0], part[-1] + 1])
                    mine = langs[row[begin:end]] == lang
                    counts = np.zeros((len(part), size), np.int64)
                    counts[np.searchsorted(part, row[begin:end][mine]), source[begin:end][mine]] = count[begin:end][mine]
                    shares = _shares(counts, whole)
                    for i in range(size):
                        apart = shares[:, i : i + 1] - shares
                        total[i] += (apart * apart // shares).sum(axis=0)
        for lang, total in sums.items():
            one, other = np.divmod(np.arange(total.size, dtype=np.int32), np.int32(len(total)))
            yield pa.record_batch(
                [pa.array([lang] * total.size, pa.string()), pa.array(one), pa.array(other), pa.array(total.ravel())],
                ["lang", "number", "other", "value"],
            )

    return run


def _term_ranks(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The first terms of every source that it uses more than its language does."""
    used = terms.select("lang", "term", "total", F.explode("sources").alias("entry")).select(
        "lang", "term", "total", "entry.number", "entry.count"
    )
    cells = used.groupBy("lang", "number", "count", "total").agg(F.count("*").alias("terms"))
    p = share(F.col("count"), F.col("n"), F.col("v"))
    q = share(F.col("total"), F.col("lang_n"), F.col("v"))
    cells = cells.join(groups, ["lang", "number"]).withColumn("p", p).withColumn("q", q).where("p > q")
    cells = cells.select("lang", "number", "count", "total", "terms", divergence(F.col("p"), F.col("q")).alias("value"))
    cells = stage_table(cells, "count-cells")

    group = Window.partitionBy("lang", "number").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "number", "value").agg(F.sum("terms").alias("terms"))
    # every value holds a term or more, so no value after the first ``top`` can matter
    values = values.withColumn("place", F.row_number().over(group)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("terms").over(group) - F.col("terms")).where(F.col("before") < top)
    wanted = cells.drop("terms").join(values.select("lang", "number", "value", "before"), ["lang", "number", "value"])
    same_value = Window.partitionBy("lang", "number", "value").orderBy("term")
    listed = used.join(wanted, ["lang", "number", "count", "total"]).withColumn("place", F.row_number().over(same_value))
    listed = listed.where(F.col("place") <= top).withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
    return listed.where(F.col("rank") <= top).select("lang", "number", F.col("term").alias("item"), "value", "rank")


def source_divergence(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far each source's words are from every other source and from its language.

    Each language keeps the terms found in ``min_documents`` of its rows. A
    source gives every kept term the share p of its words, and the divergence
    from share q is (p - q)^2 / q. Returns lang, source, part, item, value and
    rank, from 1 within each source and part, equal values by the items' bytes:
    part ``pair`` has every other source of the language with the divergence
    from it over all terms, part ``term`` the first ``top`` terms that the
    source uses more than its language does.

    NULL texts, languages and sources are read as ''. Sources without terms
    have their pairs too. Repeated rows count each time, other columns make no
    difference, and an empty table gives no rows. The driver and each task hold
    one number for each pair of sources of a language, as the result does.
    """
    ship_package(documents.sparkSession)
    read = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    order = Window.partitionBy("lang").orderBy("source")
    numbered = read.select("lang", "source").distinct().withColumn("number", F.row_number().over(order) - 1)
    numbered = stage_table(numbered, "sources")

    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    # dealt by term, all of a term's sources are in one place for both aggregates
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    counted = counted.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    entry = F.struct("number", "count")
    terms = counted.join(numbered, ["lang", "source"]).groupBy("lang", "term")
    terms = terms.agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"), F.collect_list(entry).alias("sources"))
    terms = stage_table(terms.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")

    used = terms.select("lang", F.explode("sources").alias("entry")).groupBy("lang", "entry.number")
    sizes = used.agg(F.sum("entry.count").alias("n"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_n"))
    groups = numbered.join(sizes, ["lang", "number"], "left").join(languages, "lang", "left").na.fill(0)
    groups = stage_table(groups, "source-sizes")

    totals: dict[str, tuple[int, list[int]]] = {}
    for row in groups.orderBy("lang", "number").collect():
        totals.setdefault(row["lang"], (row["v"], []))[1].append(row["n"])
    sums = terms.select("lang", "sources").mapInArrow(_pair_sums(totals), "lang string, number int, other int, value long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = numbered.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = numbered.join(others, "lang").where("number != other").join(sums, ["lang", "number", "other"], "left")
    pairs = pairs.select("lang", "number", "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "number").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("*", rank.alias("rank"), F.lit("pair").alias("part"))

    ranked = _term_ranks(terms, groups.drop("source"), top).withColumn("part", F.lit("term"))
    result = pairs.unionByName(ranked).join(numbered, ["lang", "number"])
    return result.select("lang", "source", "part", "item", "value", "rank")
