"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, folder) and returns one row per input row, with
long texts and lists condensed to digests so that results stay small and easy
to compare. The operators themselves return the texts, spans and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import contaminated_documents
from storelens.llm.near_duplicates import near_duplicate_groups
from storelens.llm.phrases import collocations
from storelens.llm.quality import score_quality
from storelens.llm.repeated_lines import without_repeated_lines
from storelens.llm.sentencepiece_codec import encode_documents
from storelens.llm.source_divergence import source_divergence
from storelens.llm.source_mixture import mix_sources
from storelens.llm.substring_index import without_repeated_word_runs
from storelens.llm.suffix_array import without_repeated_substrings
from storelens.llm.vector_links import linked_vectors


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark text, how many of their words, and from which items."""
    judged = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents over runs of four words, one row per document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Log weight of every document against the labelled good ones, and whether it is kept."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one, and how many lines went."""
    cut = without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "removed_lines", "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked to decode to its text."""
    return encode_documents(read_table(spark, folder, "documents"))


def documents_without_repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier runs of twenty words, and a digest of the rest."""
    cut = without_repeated_word_runs(read_table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256")


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat strings of fifty bytes in earlier ones, and a digest of the rest."""
    cut = without_repeated_substrings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings that point the same way, within each label."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def source_word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of other sources and of its language."""
    return source_divergence(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture takes to bring its source near a target."""
    mixed = mix_sources(read_table(spark, folder, "documents"), F.array("source"))
    source = F.element_at("sources", 1)
    return mixed.select(
        "doc_id",
        "size",
        source["size"].alias("source_size"),
        source["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )
