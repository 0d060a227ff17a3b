"""The layer jobs: raw export batches -> bronze -> silver -> gold.

* :func:`ingest_batches` loads raw batches (one per export file) into the
  bronze batch table, stamping each load with one load time; batches already
  in the ledger are skipped, so a restarted load resumes where it stopped.
* :func:`clean_to_silver` cleans bronze into a silver snapshot and returns the
  quality summary of the run; re-running replaces the snapshot.
* :func:`merge_into_silver` merges new batches into an incremental silver
  table, inserting only valid rows not yet present.
* :func:`build_gold` splits silver 80/20, fits the feature building on the
  training part only, saves it and writes the gold rows partitioned by split.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import any_missing, count_where
from cardsentry.operators.assembly import ColumnRoles, FeatureBuilder
from cardsentry.operators.quality import is_valid, quality_summary
from cardsentry.operators.sampling import random_split
from cardsentry.operators.silver import keep_first_copy
from cardsentry.sources.tables import BATCH_COL, BatchTable, write_snapshot
from cardsentry.schema import (
    BUSINESS_COLUMNS,
    DEFAULT_SEED,
    INGESTED_AT,
    KEY,
    LABEL,
    LINEAGE,
    RAW_COLUMNS,
    SILVER_AT,
    TIME,
)


def load_time() -> dt.datetime:
    """The present time (UTC), to stamp all rows of one load with."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def pending_batches(raw: DataFrame, table: BatchTable, batch_col: str = LINEAGE) -> list[str]:
    """Batch ids present in ``raw`` but not yet committed to ``table``, sorted.

    The distinct ids (one per export file) are read to the driver; their
    number grows with the files, not with the rows.
    """
    ids = raw.select(F.col(batch_col).alias("batch")).distinct()
    todo = ids.join(table.loaded_batches(), "batch", "left_anti")
    return sorted(r.batch for r in todo.collect())


def ingest_batches(
    raw: DataFrame,
    table: BatchTable,
    batches: list[str] | None = None,
    loaded_at: dt.datetime | None = None,
    batch_col: str = LINEAGE,
) -> DataFrame:
    """Loads ``batches`` of ``raw`` (default: every batch not yet loaded) into bronze.

    Every row of the load gets ``ingestion_timestamp`` = ``loaded_at`` (one
    literal, so re-reading the plan never changes it).  Returns rows loaded per
    batch, counted from the committed files.
    """
    todo = pending_batches(raw, table, batch_col) if batches is None else list(batches)
    if not todo:
        return raw.sparkSession.createDataFrame([], "batch string, rows bigint")
    stamp = loaded_at or load_time()
    rows = raw.where(F.col(batch_col).isin(*todo)).withColumn(INGESTED_AT, F.lit(stamp).cast("timestamp"))
    table.write(rows, F.col(batch_col))
    loaded = table.read(with_batch=True).where(F.col(BATCH_COL).isin(*todo))
    return loaded.groupBy(F.col(BATCH_COL).alias("batch")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def read_bronze(table: BatchTable) -> DataFrame:
    """Bronze rows in raw column order plus the load time."""
    return table.read().select(*RAW_COLUMNS, INGESTED_AT)


@dataclass
class SilverRun:
    silver: DataFrame
    summary: DataFrame


def clean_to_silver(bronze: DataFrame, silver_path: str, run_time: dt.datetime | None = None) -> SilverRun:
    """Cleans ``bronze`` into the silver snapshot at ``silver_path`` and reports quality.

    Silver keeps valid rows, one per business tuple, from the smallest export
    file; ``create_silver_timestamp`` is one literal per run.  The snapshot is
    replaced on each run, so running twice on the same bronze changes nothing.
    """
    audit = [c for c in (INGESTED_AT,) if c in bronze.columns]
    stamp = run_time or load_time()
    rows = keep_first_copy(bronze.where(is_valid()), LINEAGE, ignore=audit)
    write_snapshot(rows.withColumn(SILVER_AT, F.lit(stamp).cast("timestamp")), silver_path)
    spark = bronze.sparkSession
    silver = spark.read.parquet(silver_path)
    return SilverRun(silver, quality_summary(bronze, LINEAGE, ignore=audit))


def merge_into_silver(
    batch_rows: DataFrame, table: BatchTable, batch_id: str, merged_at: dt.datetime | None = None
) -> None:
    """Merges one batch of raw rows (possibly several files) into the silver batch table.

    Inserts valid rows whose business tuple is not yet in silver (batches
    other than this one) nor earlier in this batch (keeping the smallest file
    name).  The insert set is written as its own batch, so merging the same
    batch again recomputes and replaces it: nothing changes.  A copy of a row
    has the row's event time, so only stored rows inside the batch's event
    time range are compared (Parquet min/max statistics skip the rest).
    """
    valid = batch_rows.where(is_valid())
    fresh = keep_first_copy(valid, LINEAGE)
    if table.schema() is not None:
        existing = table.read(with_batch=True).where(F.col(BATCH_COL) != F.lit(batch_id))
        lo, hi = valid.agg(F.min(F.when(~F.isnan(TIME), F.col(TIME))), F.max(F.when(~F.isnan(TIME), F.col(TIME)))).first()
        unordered = F.col(TIME).isNull() | F.isnan(TIME)
        if lo is not None:
            existing = existing.where(F.col(TIME).between(F.lit(lo), F.lit(hi)) | unordered)
        else:
            existing = existing.where(unordered)
        known = existing.select(*BUSINESS_COLUMNS)
        cond = None
        for c in BUSINESS_COLUMNS:
            term = fresh[c].eqNullSafe(known[c])
            cond = term if cond is None else cond & term
        fresh = fresh.join(known, cond, "left_anti")
    stamp = merged_at or load_time()
    table.write(fresh.withColumn(SILVER_AT, F.lit(stamp).cast("timestamp")), F.lit(batch_id), [batch_id])


@dataclass
class GoldRun:
    gold: DataFrame
    builder: FeatureBuilder
    counts: DataFrame


GOLD_COLUMNS = ["split", KEY, LABEL]


def build_gold(
    silver: DataFrame,
    gold_path: str,
    builder_path: str,
    roles: ColumnRoles | None = None,
    seed: int = DEFAULT_SEED,
    test_fraction: float = 0.2,
) -> GoldRun:
    """Splits silver, fits feature building on train rows, writes gold by split.

    The scaler sees only training rows (every one whose amount is not NaN,
    including rows assembly drops later), so test rows never influence any
    feature.  ``counts`` reports, per split, silver rows, skipped rows (a null
    or NaN feature) and gold rows.
    """
    roles = roles or ColumnRoles()
    split = random_split(silver, test_fraction, seed)
    builder = FeatureBuilder.fit(split.where(F.col("split") == F.lit("train")), roles)
    builder.save(silver.sparkSession, builder_path)
    gold = builder.transform(split).select(
        "split", roles.key, roles.target, *roles.passthrough, *roles.scaled, "features"
    )
    gold.write.mode("overwrite").partitionBy("split").parquet(gold_path)
    spark = silver.sparkSession
    stored = spark.read.parquet(gold_path).select(
        "split", roles.key, roles.target, *roles.passthrough, *roles.scaled, "features"
    )
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
        count_where(any_missing(roles.features)).alias("skipped_rows"),
    ).withColumn("gold_rows", F.col("silver_rows") - F.col("skipped_rows"))
    return GoldRun(stored, builder, counts)


def gold_split(gold: DataFrame, part: str) -> DataFrame:
    """The train or test rows of a gold table (a partition filter: only that folder is read)."""
    return gold.where(F.col("split") == F.lit(part))


