"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words; a shorter text
is one run as a whole. One hash function orders all shingles, and a document's
sketch is its ``SKETCH`` smallest hashes. The steps:

1. Documents with equal sets become one class, named by its smallest id.
2. Inverted lists are kept for every run of four neighbouring sketch values.
   Two sets that overlap by 80 % or more share such a run (missed with a
   probability below one in a million, never for sets that fit in a sketch),
   while a passage that many different documents quote rarely fills one.
3. Classes that meet in a list form candidate clusters.
4. Within a cluster, sketches estimate the overlap of each pair and rule out
   clearly different ones; full sets decide the rest. A document that is
   already linked into a component needs no further comparison with it.

Large clusters are cut into blocks, and each pair of blocks is compared in a
task of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.hashing import LOWER_ASCII, blocks, mix, sequence_hashes, text_bytes, word_hashes, words
from storelens.session import ship_package, stage_table

SHINGLE = 5
PERCENT = 80
SKETCH = 64
RUN = 4
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    raw, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        limits = bounds[first : last + 1] - bounds[first]
        data = LOWER_ASCII[raw[bounds[first] : bounds[last]]]
        starts, ends = words(data, limits)
        hashes = word_hashes(data, starts, ends)
        runs = sequence_hashes(hashes, length)
        of_text = np.searchsorted(starts, limits)
        for low, high in zip(of_text[:-1], of_text[1:], strict=True):
            if high - low >= length:
                yield np.unique(runs[low : high - length + 1])
            else:
                yield sequence_hashes(hashes[low:high], high - low) if high > low else hashes[:0]


def list_keys(shingles: np.ndarray) -> np.ndarray:
    """The inverted lists that a set belongs to."""
    sketch = shingles[:SKETCH]
    keys = [sequence_hashes(sketch, RUN)] if len(shingles) >= 20 else []
    if len(shingles) <= 30:  # so few values may differ in every run of four
        keys.append(sequence_hashes(sketch, 2))
    return np.concatenate(keys)


def _fingerprints(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, low, high, keys = [], [], [], []
            for shingles in shingle_sets(batch.column(1), length):
                size.append(len(shingles))
                low.append(shingles.sum(dtype=np.uint64))
                high.append(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                keys.append(list_keys(shingles))
            ends = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([np.zeros(0, np.uint64), *keys])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_low", "set_high", "keys"],
            )

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), length)]
            yield pa.record_batch(
                [batch.column("cluster"), batch.column("blocks"), batch.column("doc_id"), pa.array(sets, pa.binary())],
                ["cluster", "blocks", "doc_id", "shingles"],
            )

    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets, by index, that join each component of them."""
    size = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes.astype(np.int32), np.cumsum(size)[:-1])
    none = len(values)
    sketch = np.full((len(sets), SKETCH), none, dtype=np.int32)
    for row, code in zip(sketch, codes, strict=True):
        row[: min(SKETCH, len(code))] = code[:SKETCH]
    # a sketch says nothing about values above its largest, unless it holds the whole set
    reach = np.where(size > SKETCH, sketch[:, -1], none - 1)
    known = np.zeros(none + 1, dtype=bool)
    rest, queue = np.arange(len(sets)), []
    while len(rest):
        if not queue:
            queue.append(rest[0])
            rest = rest[1:]
        one = queue.pop()
        near = rest[(100 * size[rest] >= percent * size[one]) & (100 * size[one] >= percent * size[rest])]
        if len(near):
            limit = np.minimum(reach[near], reach[one])[:, None]
            theirs = sketch[near] <= limit
            known[sketch[one]] = True
            known[none] = False
            shared = (known[sketch[near]] & theirs).sum(axis=1)
            union = theirs.sum(axis=1) + np.searchsorted(sketch[one], limit[:, 0], side="right") - shared
            known[sketch[one]] = False
            near = near[100 * shared >= (percent - 30) * union]
        if len(near):
            known[codes[one]] = True
            shared = np.array([np.count_nonzero(known[codes[other]]) for other in near])
            known[codes[one]] = False
            near = near[100 * shared >= percent * (size[one] + size[near] - shared)]
            for other in near:
                yield int(one), int(other)
            queue.extend(near)
            rest = rest[~np.isin(rest, near)]


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
        pairs = np.array(list(spanning_links(sets, percent)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return run


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns one row per row of ``documents``: doc_id, n_shingles, component_id
    (the smallest id reachable by links) and kept (doc_id = component_id).

    NULL and empty texts have no shingles and stand alone. Rows without an id
    take no part: their component is NULL and they are kept. Rows that share an
    id are one document with several texts. Extra columns are ignored.
    """
    ship_package(documents.sparkSession)
    marks = stage_table(
        documents.select("doc_id", "text").mapInArrow(
            _fingerprints(shingle),
            "doc_id long, n_shingles long, set_low long, set_high long, keys array<long>",
        ),
        "shingle-sketches",
    )
    sets = ["n_shingles", "set_low", "set_high"]
    classes = (
        marks.where("doc_id is not null and n_shingles > 0")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))
    )
    listed = classes.select("first_id", "n_shingles", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.min("first_id").alias("root"), F.max("first_id").alias("last")).where("last > root")
    clusters = connected_components(
        listed.join(shared, "key").select(F.col("first_id").alias("a"), F.col("root").alias("b")).distinct()
    )
    size = classes.select(F.col("first_id").alias("node"), "n_shingles")
    blocks_of = (
        clusters.join(size, "node")
        .groupBy("component")
        .agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    members = stage_table(
        clusters.join(blocks_of, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks"),
        "clusters",
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    partners = F.when(
        F.col("blocks") > 1,
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block),
            lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")),
        ),
    ).otherwise(F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"))))
    links = (
        documents.select("doc_id", "text")
        .join(members.hint("shuffle_hash"), "doc_id")  # the members grow with the documents
        .select("cluster", "blocks", "doc_id", "text")
        .mapInArrow(_sets(shingle), "cluster long, blocks int, doc_id long, shingles binary")
        .select("cluster", F.explode(partners).alias("pair"), "doc_id", "shingles")
        .select("cluster", "pair.i", "pair.j", "doc_id", "shingles")
        .groupBy("cluster", "i", "j")
        .applyInArrow(_compare(percent), "a long, b long")
    )
    components = connected_components(links)
    repeated_ids = marks.where("doc_id is not null and n_shingles > 0").select(*sets, "doc_id")
    firsts = repeated_ids.groupBy(*sets).agg(F.min("doc_id").alias("first_id"))
    placed = firsts.join(components, firsts.first_id == components.node, "left").select(
        *sets, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        marks.select("doc_id", *sets)
        .join(placed, sets, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def first_of_each_group(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``documents`` without near duplicates: of each group, the smallest id stays."""
    groups = near_duplicate_groups(documents, shingle, percent)
    return documents.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
