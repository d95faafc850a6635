"""Turn raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder), reads its helper tables from the folder
and returns a DataFrame; its result is written to the shared working folder as
Parquet and read again as the next stage's documents. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import clean_documents
from storelens.llm.near_duplicates import first_of_each_group
from storelens.llm.quality import good_documents
from storelens.llm.queries import read_table
from storelens.llm.repeated_lines import without_repeated_lines
from storelens.llm.sentencepiece_codec import encode_documents
from storelens.session import stage_table


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are unlike the labelled good ones."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier line; a document that loses all its words goes."""
    before = "removed_lines before"  # a column that the documents have under the name of the count
    cut = without_repeated_lines(docs.withColumnRenamed("removed_lines", before))
    cut = cut.where("removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.drop("removed_lines").withColumnRenamed(before, "removed_lines").select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain benchmark text."""
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts to SentencePiece ids."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("sentencepiece encoding", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
