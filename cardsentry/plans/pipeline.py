"""The production layer jobs run over a data folder, writing below the shared folder.

Each function runs one job end to end on the raw transactions of
``data_dir`` and returns the stored result read back, so the returned rows
are what a later job would read.  Storage goes to a fresh run folder under
``spark.checkpoint.dir`` (see :mod:`cardsentry.session`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.assembly import ColumnRoles, FeatureBuilder
from cardsentry.operators.quality import is_valid
from cardsentry.operators.sampling import random_split
from cardsentry.operators.silver import keep_first_copy, rejected_rows
from cardsentry.plans.features import feature_roles
from cardsentry.plans.layers import build_gold, clean_to_silver, ingest_batches, load_time, merge_into_silver, read_bronze
from cardsentry.plans.tables import transactions
from cardsentry.schema import INGESTED_AT, LINEAGE, RAW_COLUMNS, SILVER_AT
from cardsentry.sources.tables import BatchTable
from cardsentry.session import run_dir


def ingest_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every raw export batch (one per file) into a new bronze table and returns it.

    The rows loaded per batch are stored beside the table, as ``rows_per_batch``.
    """
    base = run_dir(spark, "bronze")
    table = BatchTable(spark, f"{base}/bronze")
    ingest_batches(transactions(spark, data_dir), table).write.parquet(f"{base}/rows_per_batch")
    return read_bronze(table)


def retry_batch_idempotent(spark: SparkSession, data_dir: str, retried: int = 3) -> DataFrame:
    """Loads every batch, then reloads the ``retried`` smallest ones: no row is doubled."""
    raw = transactions(spark, data_dir)
    table = BatchTable(spark, f"{run_dir(spark, 'bronze_retry')}/bronze")
    ingest_batches(raw, table)
    first = sorted(r[0] for r in raw.select(LINEAGE).distinct().orderBy(LINEAGE).limit(retried).collect())
    ingest_batches(raw, table, batches=first)
    return read_bronze(table)


def clean_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the raw table (as bronze) into a silver snapshot and returns the stored silver.

    The run's data-quality row is stored beside it, as ``quality``.
    """
    base = run_dir(spark, "silver")
    run = clean_to_silver(transactions(spark, data_dir), f"{base}/silver")
    run.summary.write.parquet(f"{base}/quality")
    return run.silver


#: Merges that a backlog of export files takes at most; each merge compares its rows with stored silver.
BACKLOG_MERGES = 8


def merge_batch_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the raw batches into silver in file order.

    A merge takes one export file, or, where more than ``BACKLOG_MERGES`` wait,
    several neighbouring ones: it keeps a row's copy from the earliest of them,
    which is what merging them one after the other gives.  So a long backlog of
    small files costs no Spark jobs of its own for each file.
    """
    base = run_dir(spark, "silver_merge")
    raw, table = transactions(spark, data_dir), BatchTable(spark, f"{base}/silver")
    files = [row[0] for row in raw.select(LINEAGE).distinct().orderBy(LINEAGE).collect()]
    together = max(1, math.ceil(len(files) / BACKLOG_MERGES))
    names = {file: f"files-{i // together:08d}" for i, file in enumerate(files)}
    merges = sorted(set(names.values()))
    # Each merge's rows get a folder of their own first, so that it reads its files and no other.
    numbered = spark.createDataFrame(list(names.items()), f"{LINEAGE} string, batch string")
    batches = BatchTable(spark, f"{base}/raw")
    batches.write(raw.join(F.broadcast(numbered), LINEAGE).select(*RAW_COLUMNS, "batch"), "batch", merges)
    for name in merges:
        merge_into_silver(batches.read_batch(name).select(*RAW_COLUMNS), table, name)
    return table.read().select(*RAW_COLUMNS, SILVER_AT)


def build_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits silver 80/20, fits amount scaling on train rows, writes and returns gold rows.

    Silver, skipped and gold rows per split are stored beside them, as ``row_counts``.
    """
    base = run_dir(spark, "gold")
    silver = clean_to_silver(transactions(spark, data_dir), f"{base}/silver").silver.drop(SILVER_AT)
    run = build_gold(silver, f"{base}/gold", f"{base}/feature_building", feature_roles(spark, data_dir))
    run.counts.write.parquet(f"{base}/row_counts")
    return run.gold


_RAW = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
_BUSINESS = ", ".join(f'"{c}"' for c in RAW_COLUMNS if c != LINEAGE)
REJECTED_ROWS_SQL = f"""
WITH r AS (SELECT *, coalesce("Amount" >= 0 AND "Class" IN (0, 1), false) AS valid FROM card_txns),
k AS (SELECT *, row_number() OVER (PARTITION BY valid, {_BUSINESS} ORDER BY src_file) AS place FROM r)
SELECT {_RAW}, CASE WHEN valid THEN ['duplicate'] ELSE list_filter([
  CASE WHEN "Amount" IS NULL THEN 'null_amount' END, CASE WHEN "Amount" < 0 THEN 'invalid_amount' END,
  CASE WHEN "Class" IS NULL THEN 'null_class' END, CASE WHEN "Class" NOT IN (0, 1) THEN 'invalid_class' END], lambda x: x IS NOT NULL) END AS reasons
FROM k WHERE NOT valid OR place > 1
"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning leaves out, whole and with the reasons, in a quarantine table of its own."""
    path = f"{run_dir(spark, 'quarantine')}/rows"
    rejected_rows(transactions(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def build_layers(spark: SparkSession, raw_table: str, bronze_table: str, silver_table: str, gold_table: str, roles: ColumnRoles, builder_path: str) -> None:
    """Runs ingestion, cleaning and feature building on catalog tables, each stage reading the last one's table by name.

    Bronze gets the raw table's batches that it does not hold yet; silver and
    gold are replaced.  An unknown name ends the job with Spark's error, which
    gives it, before any later stage runs.
    """
    raw = spark.table(raw_table)
    if spark.catalog.tableExists(bronze_table):
        known = spark.table(bronze_table).select(LINEAGE).distinct()
        raw = raw.join(known, LINEAGE, "left_anti").select(*raw.columns)
    raw.withColumn(INGESTED_AT, F.lit(load_time()).cast("timestamp")).write.mode("append").saveAsTable(bronze_table)
    rows = keep_first_copy(spark.table(bronze_table).where(is_valid()), LINEAGE, ignore=[INGESTED_AT])
    rows.withColumn(SILVER_AT, F.lit(load_time()).cast("timestamp")).write.mode("overwrite").saveAsTable(silver_table)
    split = random_split(spark.table(silver_table).drop(SILVER_AT))
    builder = FeatureBuilder.fit(split.where("split = 'train'"), roles)
    builder.save(spark, builder_path)
    gold = builder.transform(split).select("split", roles.key, roles.target, *roles.scaled, "features")
    gold.write.mode("overwrite").saveAsTable(gold_table)


def build_layers_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table, read by name, of a run on catalog tables that starts from the raw transactions as a named view."""
    base = run_dir(spark, "catalog")
    name = f"cards_{base.rsplit('/', 1)[-1]}"
    transactions(spark, data_dir).createOrReplaceTempView(f"{name}_raw")
    build_layers(spark, f"{name}_raw", f"{name}_bronze", f"{name}_silver", f"{name}_gold", feature_roles(spark, data_dir), f"{base}/feature_building")
    return spark.table(f"{name}_gold")
