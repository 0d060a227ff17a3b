"""Bronze, silver and gold jobs: idempotent loads, schema drift, merges and leakage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.plans import layers
from cardsentry.plans import pipeline as pl
from cardsentry.plans.quality import silver
from cardsentry.plans.tables import transactions
from cardsentry.schema import BUSINESS_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from cardsentry.sources.tables import BatchTable, SchemaDriftError, check_schema


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_keeps_every_raw_row_and_one_stamp_per_batch(spark, small_dir):
    bronze = pl.ingest_raw_to_bronze(spark, small_dir)
    raw = transactions(spark, small_dir)
    assert _same_multiset(bronze.select(*RAW_COLUMNS), raw)
    stamps = bronze.groupBy("src_file").agg(F.countDistinct("ingestion_timestamp").alias("n"))
    assert stamps.where("n != 1").count() == 0


def test_reloading_batches_never_doubles_rows(spark, small_dir):
    assert _same_multiset(pl.retry_batch_idempotent(spark, small_dir).select(*RAW_COLUMNS), transactions(spark, small_dir))


def test_drifted_batch_is_refused_whole(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    table = BatchTable(spark, str(tmp_path / "bronze"))
    layers.ingest_batches(raw, table, batches=files[:1])
    drifted = raw.withColumn("Amount", F.col("Amount").cast("string"))
    with pytest.raises(SchemaDriftError) as err:
        layers.ingest_batches(drifted, table, batches=files[1:2])
    assert err.value.drifted == ["Amount"]
    stored = table.read()
    assert stored.schema["Amount"].dataType.simpleString() == "double"
    assert stored.where(F.col("src_file") == files[1]).count() == 0


def test_schema_check_names_every_difference(spark):
    a = spark.createDataFrame([], "x int, y string").schema
    b = spark.createDataFrame([], "x bigint, z string").schema
    with pytest.raises(SchemaDriftError) as err:
        check_schema(a, b)
    assert err.value.drifted == ["x", "z", "y"]


def test_failed_write_leaves_no_partial_batch_and_restart_loads_it(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    table = BatchTable(spark, str(tmp_path / "bronze"))
    layers.ingest_batches(raw, table, batches=files[:2])
    # made-up failure: every row of the third file raises while being written
    bomb = raw.withColumn(
        "Amount",
        F.when(F.col("src_file") == files[2], F.raise_error(F.lit("crash")).cast("double")).otherwise(F.col("Amount")),
    )
    with pytest.raises(Exception):
        layers.ingest_batches(bomb, table, batches=files[2:3])
    assert table.read().where(F.col("src_file") == files[2]).count() == 0
    assert sorted(r.batch for r in table.loaded_batches().collect()) == files[:2]
    layers.ingest_batches(raw, table)
    assert _same_multiset(table.read().select(*RAW_COLUMNS), raw)


def test_silver_rerun_changes_nothing(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    path = str(tmp_path / "silver")
    t = dt.datetime(2024, 5, 1)
    first = layers.clean_to_silver(raw, path, t).silver.collect()
    second = layers.clean_to_silver(raw, path, t).silver.collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_merging_batches_equals_cleaning_all(spark, small_dir):
    merged = pl.merge_batch_into_silver(spark, small_dir).select(*RAW_COLUMNS)
    assert _same_multiset(merged, silver(spark, small_dir))


def test_merging_a_batch_twice_changes_nothing(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    table = BatchTable(spark, str(tmp_path / "silver"))
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    first = raw.where(F.col("src_file").isin(*files[:5]))
    layers.merge_into_silver(first, table, "a")
    layers.merge_into_silver(raw.where(F.col("src_file").isin(*files[5:])), table, "b")
    before = table.read().select(*BUSINESS_COLUMNS)
    snapshot = before.collect()
    layers.merge_into_silver(first, table, "a")
    after = table.read().select(*BUSINESS_COLUMNS).collect()
    assert sorted(map(str, snapshot)) == sorted(map(str, after))


def test_test_rows_never_change_train_features(spark, small_dir, tmp_path):
    rows = silver(spark, small_dir)
    a = layers.build_gold(rows, str(tmp_path / "g1"), str(tmp_path / "f1"))
    # made-up change: every test row's amount is multiplied by 1000
    split = layers.random_split(rows)
    changed = split.withColumn(
        "Amount", F.when(F.col("split") == "test", F.col("Amount") * 1000).otherwise(F.col("Amount"))
    ).drop("split")
    b = layers.build_gold(changed, str(tmp_path / "g2"), str(tmp_path / "f2"))
    ta = {r.txn_id: tuple(r.features) for r in a.gold.where("split = 'train'").collect()}
    tb = {r.txn_id: tuple(r.features) for r in b.gold.where("split = 'train'").collect()}
    assert ta == tb and len(ta) > 0
    counts = {r.split: r for r in a.counts.collect()}
    assert sum(r.gold_rows for r in counts.values()) == a.gold.count()


def test_layer_reads_path_or_catalog_table(spark, small_dir, tmp_path):
    from cardsentry.sources.tables import read_layer

    raw = transactions(spark, small_dir)
    path = str(tmp_path / "layer")
    raw.write.parquet(path)
    assert read_layer(spark, path).count() == raw.count()
    raw.createOrReplaceTempView("raw_layer_view")
    assert read_layer(spark, "raw_layer_view").count() == raw.count()


def test_reading_an_empty_batch_gives_no_rows(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    table = BatchTable(spark, str(tmp_path / "t"))
    table.write(raw.limit(3), F.lit("a"))
    table.write(raw.where("false"), F.lit("b"))
    assert table.read_batch("a").count() == 3
    assert table.read_batch("b").count() == 0


def test_a_long_backlog_takes_few_merges(spark, tmp_path):
    """Sixty made-up files of two rows; every second file sends a row of the file before again."""
    rows = [(i - i % 2 * j, 60.0 * (i - i % 2 * j), 1.5, 0, f"export_{i:03d}.csv") for i in range(60) for j in (0, 1)]
    found = spark.createDataFrame(rows, "txn_id long, Time double, Amount double, Class int, src_file string")
    raw = found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    raw.write.parquet(str(tmp_path / "card_txns.parquet"))
    merged = pl.merge_batch_into_silver(spark, str(tmp_path))
    folders = {name.split("load_batch=")[1].split("/")[0] for name in merged.inputFiles()}
    assert 1 < len(folders) <= pl.BACKLOG_MERGES
    assert sorted((r.txn_id, r.src_file) for r in merged.collect()) == [(i, f"export_{i:03d}.csv") for i in range(60)]
