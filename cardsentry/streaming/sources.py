"""Streaming sources: raw export files and stored score files as they land.

A landing folder receives export files over time.  The file source lists new
files at each trigger, oldest first, and records in its checkpoint which
files each micro-batch took, so a restarted query resumes with the next
unprocessed file and never takes a file twice.  A file is never split across
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardsentry.schema import RAW_SCHEMA
from cardsentry.sources.raw import CSV_OPTIONS


def raw_file_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "csv",
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Raw export rows from files landing in ``landing_dir`` (searched recursively), with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).option(
            "pathGlobFilter", "*.csv"
        )
    return reader.format(fmt).load(landing_dir)


def score_file_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored score rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.option("pathGlobFilter", "*.parquet").parquet(landing_dir)
