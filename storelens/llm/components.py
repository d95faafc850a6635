"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named by its smallest node.

    ``links`` holds pairs of node numbers (a long, b long) in any direction;
    NULLs, loops and repeated pairs are allowed. Returns node, component.

    Each round re-hangs every node's neighbours on its smallest neighbour,
    first the larger ones, then the smaller ones, until every component is a
    star. That takes few rounds even for long chains, a node's neighbours are
    only ever aggregated to their minimum, and each round is written to the
    shared folder, so lost executors cost one round at most.
    """
    edges = stage_table(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("low"))
        hung = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = hung.groupBy("node").agg(F.min("to").alias("low"))
        edges = stage_table(
            hung.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("to").alias("node"), "low"))).alias("e"))
            .select("e.node", F.col("e.low").alias("to"))
            .where("node <> to")
            .distinct(),
            "links",
        )
    return edges.select("node", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
