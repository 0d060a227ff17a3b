"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
The raw transaction table is read with its fixed schema, so a drifted file
fails at read time instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schema import RAW_SCHEMA
from cardsentry.session import table_path

TRANSACTIONS = "card_txns"
SCORES = "scored_txns"
TUNING_GRID = "tuning_grid"
COLUMN_ROLES = "column_roles"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card transactions, read with the export schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, TRANSACTIONS))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model scores: one row per scored transaction per model (retried copies included)."""
    return read_table(spark, data_dir, SCORES)


def tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyper-parameter settings: the tuning grid and one preset per candidate model."""
    return read_table(spark, data_dir, TUNING_GRID)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and vector position of each column in feature building."""
    return read_table(spark, data_dir, COLUMN_ROLES)
