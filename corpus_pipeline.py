"""The corpus pipeline: from raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame;
all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import language_id, line_dedup, near_duplicates, packing, perplexity
from cardsentry.session import run_dir, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents whose language can be told from their text."""
    return language_id.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that pass the base rules and lie within their language's perplexity band."""
    return perplexity.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves each line that repeats across documents only where it comes first."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences of token ids, each with its checksum."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``data_dir``; each stage's rows are stored before the next reads them."""
    docs, base = spark.read.parquet(table_path(data_dir, "documents")), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
