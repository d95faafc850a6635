"""Quality classification by importance resampling against labelled good texts.

Two generative models share one set of hashed buckets for words and pairs of
words: the target model counts labelled good documents, the raw model counts
the whole corpus. A document's log weight is the logarithm of the ratio of the
two probabilities of its text, per word, so that long texts are judged like
short ones. Documents are then drawn without replacement in proportion to
their weights, by the Gumbel top-k rule: add Gumbel noise to each log weight
and keep the k largest. k is the number of documents whose weight is above a
cut, which held-out labelled documents set.

Toxic documents weigh nothing, so they are never drawn. A few insults hardly
move the ratio of a long text, so toxicity is judged by single word stems:
those that labelled toxic documents hold far more often than other labelled
ones, by a margin that held-out labels set.

The labelled sample is bounded by ``max_labels``; everything else covers all
documents. The models have a fixed size and go to the driver as sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.hashing import LOWER_ASCII, blocks, sequence_hashes, text_bytes, word_hashes, words
from storelens.llm.rows import row_key
from storelens.session import drop_staged, ship_package, stage_table

BUCKETS = 1 << 18  # half for words, half for pairs of words
SLICES = 16
MAX_LABELS = 20_000
SOFTNESS = 0.01
KEEP_GOOD = 5  # wrongly rejecting a good document weighs as much as keeping so many bad ones
STEM = 5
LEAST_TOXIC = 3  # labelled toxic documents that must hold a stem before it can mark others
SEED = 42


class Words(NamedTuple):
    """The words of a run of texts: their bytes, where each starts and ends, and its text's index in the run."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    texts: int

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Every word's and word pair's bucket, and its text's index."""
        half = np.uint64(BUCKETS // 2)
        hashes = word_hashes(self.data, self.starts, self.ends)
        same = self.text[1:] == self.text[:-1]
        pairs = sequence_hashes(hashes, 2)[same] % half + half
        return np.concatenate([hashes % half, pairs]).astype(np.int64), np.concatenate([self.text, self.text[:-1][same]])

    def stems(self) -> np.ndarray:
        """Hash of each word's first ``STEM`` bytes, which most forms of a word share."""
        return word_hashes(self.data, self.starts, np.minimum(self.ends, self.starts + STEM))


def lower_words(texts: pa.Array) -> Iterator[Words]:
    raw, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        limits = bounds[first : last + 1] - bounds[first]
        data = LOWER_ASCII[raw[bounds[first] : bounds[last]]]
        starts, ends = words(data, limits)
        yield Words(data, starts, ends, np.searchsorted(limits, starts, side="right") - 1, last - first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
        for run in lower_words(batch.column("text")):
            bucket, text = run.buckets()
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[good[: run.texts][text]], minlength=BUCKETS)
            good = good[run.texts :]
    yield _slices(raw, target)


def _slices(raw: np.ndarray, target: np.ndarray, first: int = 0) -> pa.RecordBatch:
    width = BUCKETS // SLICES
    parts = range(len(raw) // width)
    return pa.record_batch(
        [
            pa.array([first + i for i in parts], pa.int32()),
            pa.array([raw[i * width : (i + 1) * width].tobytes() for i in parts], pa.binary()),
            pa.array([target[i * width : (i + 1) * width].tobytes() for i in parts], pa.binary()),
        ],
        ["slice", "raw", "target"],
    )


def _add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS // SLICES), np.int64)
    for batch in batches:
        for i, name in enumerate(["raw", "target"]):
            for counts in batch.column(name):
                totals[i] += np.frombuffer(counts.as_buffer(), np.int64)
    yield _slices(totals[0], totals[1], key[0].as_py())


def _distinct_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.select(["doc_id", "toxic", "held_out"])
        for run in lower_words(batch.column("text")):
            stems = run.stems()
            order = np.lexsort((stems, run.text))
            stems, text = stems[order], run.text[order]
            new = np.append(True, (stems[1:] != stems[:-1]) | (text[1:] != text[:-1]))[: len(stems)]
            found = rest.take(pa.array(text[new]))
            yield pa.record_batch([*found.columns, pa.array(stems[new].view(np.int64))], [*found.schema.names, "stem"])
            rest = rest.slice(run.texts)


@dataclass
class QualityModel:
    """Log ratio per bucket, hashes of toxic stems, the cut for log weights and the key of the last document drawn."""

    ratio: np.ndarray
    toxic_stems: np.ndarray
    cut: float = -math.inf
    last_key: float = -math.inf

    def log_weight(self, text: Column) -> Column:
        """Log weight per word of a text; NULL without words, minus infinity with a toxic stem."""
        ratio, toxic_stems = self.ratio, self.toxic_stems

        def score(texts: pa.Array) -> pa.Array:
            out = []
            for run in lower_words(texts):
                bucket, text_of = run.buckets()
                n = np.bincount(run.text, minlength=run.texts)
                total = np.bincount(text_of, weights=ratio[bucket], minlength=run.texts).astype(float)
                total[run.text[np.isin(run.stems(), toxic_stems)]] = -np.inf
                out.append(np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0))
            return pa.array(np.concatenate([np.zeros(0), *out]), pa.float64(), from_pandas=True)

        return F.arrow_udf(score, "double")(text)

    def key(self, log_weight: Column, row: Column) -> Column:
        """Log weight with Gumbel noise that depends on the row alone, so any rerun draws the same."""
        uniform = (F.pmod(F.xxhash64(row, F.lit(SEED)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return (log_weight - F.lit(self.cut if math.isfinite(self.cut) else 0.0)) / SOFTNESS - F.log(-F.log(uniform))

    def accepts(self, log_weight: Column, row: Column) -> Column:
        return F.coalesce((log_weight > -math.inf) & (self.key(log_weight, row) >= self.last_key), F.lit(False))


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The cut with the least cost on labelled scores; none if either kind is missing."""
    if good.all() or not good.any():
        return -math.inf
    order = np.argsort(scores)
    scores, good = scores[order], good[order]
    cost = KEEP_GOOD * np.append(0.0, np.cumsum(good)) + np.append(np.cumsum(~good[::-1])[::-1], 0)
    cost[1:-1][scores[1:] == scores[:-1]] = np.inf  # no cut can part equal scores
    least = np.flatnonzero(cost == cost.min())
    i = least[len(least) // 2]
    return float(scores[0] - 1 if i == 0 else (scores[i - 1] + scores[min(i, len(scores) - 1)]) / 2)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by ever finer histograms; ties count one by one."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = values.where(F.col(column).between(low, high))
        bins = 1000
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return high
        bin_of = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")
        counts = inside.groupBy(bin_of).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda row: -row.bin):
            if above + row.n >= k:
                break
            above += row.n
        if row.low == row.high:
            return row.low
        if row.n <= 10_000:
            found = values.where(F.col(column).between(row.low, row.high)).select(column).collect()
            return sorted((r[0] for r in found), reverse=True)[k - above - 1]
        low, high = row.low, row.high


def find_toxic_stems(documents: DataFrame, sample: DataFrame) -> np.ndarray:
    """Hashes of the word stems that mark a document as toxic.

    A stem's evidence is the log ratio of its shares of the toxic and of the
    other labelled documents. ``sample`` (doc_id, toxic, held_out) is bounded,
    and so are the words of its texts. Without labels of both kinds there are none.
    """
    held = stage_table(
        documents.select("doc_id", "text")
        .join(sample.where("toxic is not null"), "doc_id")
        .select("doc_id", "text", "toxic", "held_out")
        .mapInArrow(_distinct_stems, "doc_id long, toxic boolean, held_out boolean, stem long"),
        "labelled-stems",
    )
    sizes = held.where("not held_out").groupBy("toxic").agg(F.count_distinct("doc_id").alias("n")).collect()
    size = {row.toxic: row.n for row in sizes}
    if len(size) < 2:
        return np.zeros(0, np.uint64)
    toxic, other = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    evidence = F.log((toxic + 0.5) / (size[True] + 1)) - F.log((other + 0.5) / (size[False] + 1))
    stems = held.where("not held_out").groupBy("stem").agg(evidence.alias("evidence"), toxic.alias("n"))
    stems = stage_table(stems.where((F.col("n") >= LEAST_TOXIC) & (F.col("evidence") > 0)), "toxic-stems")
    judged = (
        held.where("held_out")
        .join(stems, "stem", "left")
        .groupBy("doc_id", "toxic")
        .agg(F.coalesce(F.max("evidence"), F.lit(0.0)).alias("evidence"))
        .toPandas()
    )
    cut = -best_cut(-judged.evidence.to_numpy(float), ~judged.toxic.to_numpy(bool))
    found = stems.where(F.col("evidence") > cut).select("stem").toPandas()
    drop_staged(held, stems)
    return found.stem.to_numpy(np.int64).view(np.uint64)


def train(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> tuple[QualityModel, DataFrame]:
    """Fit both models, set the cut and draw.

    ``labels`` has doc_id, quality (1 good, 0 bad) and, if known, toxic (1 or
    0); of repeated labels the worst counts, NULLs are ignored. Toxic documents
    are examples of neither quality. Without labels of both kinds nothing is
    known to be bad, and every document with words is accepted. Returns the
    model and a table of row (see ``row_key``) and log_weight.
    """
    ship_package(documents.sparkSession)
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    sample = (
        labels.select("doc_id", "quality", toxic.cast("int").alias("toxic"))
        .where("doc_id is not null and (quality is not null or toxic is not null)")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"), (F.max("toxic") > 0).alias("toxic"))
        .withColumn("good", F.when(F.col("toxic"), None).otherwise(F.col("good")))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .select("doc_id", "good", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2)) == 0).alias("held_out"))
    )
    sample = F.broadcast(stage_table(sample, "labelled-sample"))  # ``max_labels`` rows at most
    counts = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id", "left")
        .select("text", (F.col("good") & ~F.col("held_out")).alias("good"))
        .mapInArrow(_count, "slice int, raw binary, target binary")
        .groupBy("slice")
        .applyInArrow(_add, "slice int, raw binary, target binary")
    )
    raw, target = np.zeros((SLICES, BUCKETS // SLICES)), np.zeros((SLICES, BUCKETS // SLICES))
    for row in counts.collect():  # ``SLICES`` rows
        raw[row.slice], target[row.slice] = np.frombuffer(row.raw, np.int64), np.frombuffer(row.target, np.int64)

    def log_share(values: np.ndarray) -> np.ndarray:
        values = values.reshape(2, -1) + 0.5
        return np.log(values / values.sum(axis=1, keepdims=True)).ravel()

    ratio = (log_share(target) - log_share(raw)).astype(np.float32)
    model = QualityModel(ratio, find_toxic_stems(documents, sample))
    weights = stage_table(
        documents.select(row_key(), model.log_weight(F.col("text")).alias("log_weight")), "log-weights"
    )
    held_out = (
        weights.where(F.col("log_weight") > -math.inf)
        .select(F.col("row.doc_id").alias("doc_id"), "log_weight")
        .join(sample.where("held_out and good is not null"), "doc_id")
        .select("log_weight", "good")
        .toPandas()
    )
    model.cut = best_cut(held_out.log_weight.to_numpy(float), held_out.good.to_numpy(bool))
    k = weights.where(F.col("log_weight") >= model.cut).count() if math.isfinite(model.cut) else 0
    if k:
        keys = weights.where(F.col("log_weight") > -math.inf).select(model.key(F.col("log_weight"), F.col("row")).alias("key"))
        model.last_key = kth_largest(keys, "key", k)
    return model, weights


def score_quality(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Judge every document: doc_id, log_weight and kept.

    Texts without words (NULL, empty) have no log weight, toxic ones have
    minus infinity; both are rejected.
    Repeated rows get equal results; extra columns are ignored.
    """
    model, weights = train(documents, labels, max_labels)
    return weights.select(
        "row.doc_id", "log_weight", model.accepts(F.col("log_weight"), F.col("row")).alias("kept")
    )


def good_documents(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """The accepted rows of ``documents``, with all their columns."""
    model, _ = train(documents, labels, max_labels)
    row = F.struct("doc_id", F.xxhash64("text"))
    return documents.where(model.accepts(model.log_weight(F.col("text")), row))
