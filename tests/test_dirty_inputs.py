"""Inputs that larger tables are certain to hold: bad fields, empty batches, late retries, infinite values."""

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.plans.layers import merge_into_silver
from cardsentry.plans.tables import transactions
from cardsentry.schema import LINEAGE, RAW_SCHEMA
from cardsentry.sources.raw import malformed_by_file, read_raw_csv, typed_rows
from cardsentry.sources.tables import BatchTable
from cardsentry.streaming.pipeline import start_model_metrics


def _export_file(tmp_path):
    """Three made-up export lines, two of them with a field that cannot be read."""
    names = RAW_SCHEMA.fieldNames()
    rows = [{n: "1" for n in names}, {n: "1" for n in names} | {"Amount": "broken"}, {n: "1" for n in names} | {"V3": "x"}]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([",".join(names), *(",".join(r[n] for n in names) for r in rows)]))
    return str(path)


def test_rows_with_any_bad_field_count_as_malformed(spark, tmp_path):
    path = _export_file(tmp_path)
    for infer in (False, True):
        read = read_raw_csv(spark, path, infer=infer)
        report = malformed_by_file(read).first()
        assert (report.rows, report.malformed_rows) == (3, 2)
        assert [r.Amount for r in typed_rows(read).collect()] == [1.0, None, 1.0]


def test_merge_after_a_batch_without_valid_rows(spark, small_dir, tmp_path):
    raw = transactions(spark, small_dir)
    table = BatchTable(spark, str(tmp_path / "silver"))
    merge_into_silver(raw.where("Class = 2"), table, "first")
    assert table.read().count() == 0
    one = raw.where(F.col("Amount") > 1).where("Class = 0").limit(1).withColumn(LINEAGE, F.lit("a"))
    merge_into_silver(one, table, "second")
    assert table.read().count() == 1


def test_late_retries_of_a_score_count_once(spark, tmp_path):
    schema = "txn_id long, model string, fold int, Class int, prediction double, prob_one double, scored_at timestamp"
    rows = [(1, "m", None, 1, 1.0, 0.9, dt.datetime(2024, 3, 20)), (2, "m", None, 0, 0.0, 0.1, dt.datetime(2024, 3, 1)),
            (2, "m", None, 0, 0.0, 0.1, dt.datetime(2024, 3, 9))]
    source, result = str(tmp_path / "scores"), str(tmp_path / "metrics")
    for row in rows:  # one file and trigger each, the second days late, the third a retry
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        start_model_metrics(stream, result, str(tmp_path / "state")).awaitTermination()
    counts = spark.read.parquet(result).first()
    assert (counts.tp, counts.tn, counts.rows) == (1, 1, 2)
