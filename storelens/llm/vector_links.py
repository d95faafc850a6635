"""Near-duplicate embeddings: links by cosine similarity within a label.

Equal vectors of a label form one class first, so large groups of copies cost
one vector. The classes of a label are spread over shards; each shard gets a
small-world graph, and every class of the label is looked up in every shard.
Cosines are computed in double precision. A task reports how many vectors each
class is linked to and which of its classes hang together, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.small_world import SmallWorld
from storelens.session import ship_package, stage_table

LEAST_COSINE = 0.93
SHARD = 8192


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of n nodes by the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares must neither overflow nor vanish
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lookup(least: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("class_id")
        ids, copies = group.column("class_id").to_numpy(), group.column("copies").to_numpy()
        unit = _unit(group.column("vector"))
        stored = np.flatnonzero(group.column("stored").to_numpy())
        asking = np.flatnonzero(group.column("asking").to_numpy())
        root, linked = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        if len(stored) and len(asking):
            for query, vector in SmallWorld(unit[stored]).within(unit[asking], least):
                a, b = asking[query], stored[vector]
                a, b = a[a != b], b[a != b]
                linked += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
                root = np.minimum(root, _roots(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root])))
        return pa.table({"class_id": ids, "linked": linked, "root": ids[root]})

    return run


def linked_vectors(embeddings: DataFrame, least: float = LEAST_COSINE, shard: int = SHARD) -> DataFrame:
    """Link embeddings (vec_id, embedding, label) of one label with a cosine of at least ``least``.

    Returns one row per row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable, itself included) and kept.

    Rows with a NULL id or label, and vectors that are NULL, empty, zero or
    hold NULLs or non-finite numbers, link with nothing. Vectors of different
    lengths are never linked. Repeated rows count as vectors of their own.
    """
    ship_package(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False)
    )
    same = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("y")))
    marked = embeddings.select("vec_id", "label", vector.alias("vector"), same.alias("same"))
    classes = stage_table(
        marked.where("same is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("kind", F.struct("same.label", F.size("vector").alias("length"))),
        "vector-classes",
    )
    shards = classes.groupBy("kind").agg(F.ceil(F.count("*") / F.lit(shard)).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64("class_id"), F.col("shards")).cast("int")
    every = F.sequence(F.lit(0), F.col("shards") - 1)
    # task (i, j) looks up the classes of shard j in the graph of shard i
    tasks = F.array_union(
        F.transform(every, lambda other: F.struct(own.alias("i"), other.alias("j"))),
        F.transform(every, lambda other: F.struct(other.alias("i"), own.alias("j"))),
    )
    found = stage_table(
        classes.join(shards, "kind")
        .select("kind", "class_id", "copies", "vector", own.alias("own"), F.explode(tasks).alias("task"))
        .select(
            "kind", "task", "class_id", "copies", "vector",
            (F.col("task.i") == F.col("own")).alias("stored"), (F.col("task.j") == F.col("own")).alias("asking"),
        )
        .groupBy("kind", "task")
        .applyInArrow(_lookup(least), "class_id long, linked long, root long"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("class_id").agg(F.sum("linked").alias("linked"))
    placed = (
        classes.select("same", "class_id", "copies")
        .join(counts, "class_id")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "same",
            (F.col("copies") - 1 + F.col("linked")).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    return (
        marked.select("vec_id", "same")
        .join(placed, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
