"""Thresholds, fraud value, quarantine and layers on catalog tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardsentry.operators import metrics
from cardsentry.operators.silver import rejected_rows, silver_rows
from cardsentry.plans import evaluation, features, pipeline, tables
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module, job, sql", [
    (evaluation, "tune_decision_threshold", "DECISION_THRESHOLDS_SQL"), (evaluation, "fraud_value_by_model", "FRAUD_VALUE_SQL"),
    (pipeline, "quarantine_rejected_rows", "REJECTED_ROWS_SQL"), (features, "fold_scaler_stats", "FOLD_SCALER_STATS_SQL")])
def test_equals_sql(spark, request, folder, module, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, job)(spark, data_dir), getattr(module, sql), data_dir)


def test_equal_f1_goes_to_the_higher_threshold(spark):
    rows = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.8), ("a", 0, 0.7), ("a", 1, 0.6), ("b", 0, 0.5)], "model string, Class int, prob_one double")
    found = {r.model: (r.threshold, r.best_f1) for r in metrics.best_thresholds(rows, ["model"]).collect()}
    assert found == {"a": (0.9, pytest.approx(2 / 3)), "b": (0.5, 0.0)}


def test_rejected_rows_and_silver_make_up_the_input(spark, odd_dir):
    raw = tables.transactions(spark, odd_dir)
    raw = raw.union(raw.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(25_000)))).drop("n"))
    rejected = rejected_rows(raw).cache()
    assert rejected.count() + silver_rows(raw).count() == raw.count()
    assert rejected.where("size(reasons) = 0").count() == 0
    assert silver_rows(rejected.where("reasons[0] <> 'duplicate'").drop("reasons")).count() == 0


def test_catalog_layers_equal_the_stored_ones(spark, small_dir, tmp_path):
    tables.transactions(spark, small_dir).createOrReplaceTempView("cards_raw")
    names, roles = ["layer_bronze", "layer_silver", "layer_gold"], features.feature_roles(spark, small_dir)
    rows = lambda df: sorted(map(str, df.select("split", "txn_id", "Class", "Amount", "features").collect()))
    try:
        with pytest.raises(AnalysisException, match="no_such_table"):
            pipeline.build_layers(spark, "no_such_table", *names, roles, str(tmp_path / "fit"))
        assert not any(map(spark.catalog.tableExists, names))
        for _ in range(2):
            pipeline.build_layers(spark, "cards_raw", *names, roles, str(tmp_path / "fit"))
            assert rows(spark.table("layer_gold")) == rows(pipeline.build_gold_features(spark, small_dir))
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
