"""Mix overlapping sources to target weights by a min-cost flow of words.

Documents are added up by membership pattern, the set of sources that hold
them. Words flow from the patterns to the sources' quotas, and each further
copy of a pattern costs more than the one before. With costs that only rise
with the copy, the cheapest flow is found copy by copy: as much as possible is
routed through first copies, rerouting what was placed before where that makes
room, then through second copies, and so on. The graph has one node for each
source and pattern, however many documents there are.

Which documents of a pattern are taken once more than the others is drawn by
hash, in an order added up over slices of documents, so no task sees them all.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import stage_table

WORD = "[^ \\t-\\r]+"
SLICE = 10_000
LAST_PICKS = 2  # documents chosen by size for what the drawn ones leave open


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int, weights: tuple[int, ...], most: int) -> dict[str | None, float]:
    """Share ``total`` by weight, at most ``most`` times its size to any source; sources in code point order, None last."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, open_sources = {}, order
    while open_sources:
        together = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if total * weight[s] > most * sizes[s] * together]
        if not full:
            return targets | {s: total * weight[s] / together for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        total -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route_words(patterns: list[tuple[tuple, int]], quotas: dict[str | None, int], most: int) -> list[int]:
    """Words that each pattern (its sources, its words) gives in the cheapest flow that fills most of the quotas."""
    given = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    left = dict(quotas)
    holders: dict[str | None, list[int]] = {}
    for p, (sources, _) in enumerate(patterns):
        for source in sources:
            holders.setdefault(source, []).append(p)

    def path(copies: int) -> list[tuple[int, str | None]] | None:
        """The shortest way from a pattern with words to spare to an open quota: (pattern, source it gives to), ..."""
        came_from: dict[int, tuple[int, str | None] | None] = {
            p: None for p, (_, words) in enumerate(patterns) if sum(given[p].values()) < copies * words
        }
        queue, seen = deque(came_from), set()
        while queue:
            p = queue.popleft()
            for source in patterns[p][0]:
                if source in seen:
                    continue
                seen.add(source)
                if left[source] > 0:
                    way, step = [(p, source)], came_from[p]
                    while step:
                        way.append(step)
                        step = came_from[step[0]]
                    return way[::-1]
                for other in holders[source]:  # whose words here could go elsewhere
                    if other not in came_from and given[other][source] > 0:
                        came_from[other] = p, source
                        queue.append(other)
        return None

    for copies in range(1, most + 1):
        while way := path(copies):
            first, (_, last_source) = way[0][0], way[-1]
            amount = min(copies * patterns[first][1] - sum(given[first].values()), left[last_source])
            for (_, source), (freed, _) in zip(way, way[1:]):
                amount = min(amount, given[freed][source])
            for i, (p, source) in enumerate(way):
                given[p][source] += amount
                if i + 1 < len(way):
                    given[way[i + 1][0]][source] -= amount
            left[last_source] -= amount
    return [sum(to.values()) for to in given]


def mix_sources(
    documents: DataFrame, sources: Column, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0
) -> DataFrame:
    """How often a mixture takes each document so that every source gets near its target.

    ``sources`` is the array of sources that hold a document; NULL stands for a
    source of its own. In code point order, NULL last, sources have the
    ``weights``, repeated as needed, and share as many words as there are. No
    document is taken more than ``most`` times, whole documents only.

    Returns one row per document: doc_id, size in words, ``copies``, and
    ``sources`` with the source, size and target of each. NULL and empty texts
    have size 0, repeated rows and ids are documents of their own, other
    columns make no difference, and an empty table gives no rows. The same
    documents and seed give the same mixture on any cluster.
    """
    spark = documents.sparkSession
    members = F.array_sort(F.array_distinct(sources)).alias("members")
    sized = stage_table(documents.select("doc_id", members, word_count(F.col("text")).alias("size")), "document-sizes")
    patterns = sized.groupBy("members").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()

    sizes: dict[str | None, int] = {}
    for row in patterns:
        for source in row["members"]:
            sizes[source] = sizes.get(source, 0) + row["words"]
    targets = source_targets(sizes, sum(row["words"] for row in patterns), weights, most)
    quotas = {source: round(target) for source, target in targets.items()}
    routed = route_words([(tuple(row["members"]), row["words"]) for row in patterns], quotas, most)
    plan = []
    for row, words in zip(patterns, routed):
        copies, rest = divmod(words, row["words"]) if row["words"] else (0, 0)
        described = [(source, sizes[source], targets[source]) for source in row["members"]]
        plan.append((row["members"], copies, rest, -(-row["documents"] // SLICE), described))
    plan = spark.createDataFrame(
        plan,
        "members array<string>, copies long, rest long, slices long, sources array<struct<source:string,size:long,target:double>>",
    )

    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    same = F.col("members").eqNullSafe(F.col("pattern"))
    docs = sized.withColumn("drawn", drawn).join(plan.withColumnRenamed("members", "pattern"), same).drop("pattern")
    docs = docs.withColumn("slice", F.pmod("drawn", "slices"))
    slices = docs.groupBy("members", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("members").orderBy("slice")
    slices = slices.select("members", "slice", (F.sum("words").over(earlier) - F.col("words")).alias("offset"))
    in_slice = Window.partitionBy("members", "slice").orderBy("drawn", "doc_id", "size")
    through = F.col("offset") + F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    docs = docs.join(slices, ["members", "slice"]).withColumn("place", F.row_number().over(in_slice))
    docs = stage_table(docs.withColumn("again", through <= F.col("rest")), "drawn-documents")

    for _ in range(LAST_PICKS):
        open_words = F.col("rest") - F.col("chosen")
        chosen = docs.groupBy("members", "rest").agg(F.sum(F.when(F.col("again"), F.col("size")).otherwise(0)).alias("chosen"))
        gaps = chosen.select("members", open_words.alias("gap")).where("gap > 0")
        misses = F.struct(F.abs(F.col("size") - F.col("gap")).alias("by"), "drawn", "slice", "place")
        picks = docs.where("not again").join(gaps, "members").where("abs(size - gap) < gap")
        picks = picks.groupBy("members").agg(F.min(misses).alias("pick"))
        picks = picks.select("members", "pick.slice", "pick.place", F.lit(True).alias("picked"))
        docs = docs.join(picks, ["members", "slice", "place"], "left")
        docs = docs.withColumn("again", F.col("again") | F.col("picked").isNotNull()).drop("picked")
    return docs.select("doc_id", "size", (F.col("copies") + F.col("again").cast("long")).alias("copies"), "sources")
