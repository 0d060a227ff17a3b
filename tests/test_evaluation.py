"""Evaluation reports against SQL, golden cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import metrics as m
from cardsentry.plans import evaluation as ev
from oracle import assert_same_rows

REPORTS = [
    (ev.metrics_by_model_and_fold, ev.METRICS_BY_MODEL_AND_FOLD_SQL),
    (ev.holdout_metrics_report, ev.HOLDOUT_METRICS_REPORT_SQL),
    (ev.roc_auc_by_model_and_fold, ev.ROC_AUC_BY_MODEL_AND_FOLD_SQL),
    (ev.roc_curve_points, ev.ROC_CURVE_POINTS_SQL),
    (ev.pr_curve_points, ev.PR_CURVE_POINTS_SQL),
    (ev.pr_auc_by_model, ev.PR_AUC_BY_MODEL_SQL),
    (ev.cv_leaderboard, ev.CV_LEADERBOARD_SQL),
    (ev.top_k_models, ev.TOP_K_MODELS_SQL),
    (ev.pooled_oof_confusion, ev.POOLED_OOF_CONFUSION_SQL),
    (ev.holdout_leaderboard, ev.HOLDOUT_LEADERBOARD_SQL),
    (ev.export_test_predictions, ev.EXPORT_TEST_PREDICTIONS_SQL),
    (ev.calibration_bins, ev.CALIBRATION_BINS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


TIED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.3), (1, 0.3), (0, 0.1)]


@pytest.fixture()
def tied(spark):
    return spark.createDataFrame(
        [("m", y, float(s > 0.5), s) for y, s in TIED], "model string, Class int, prediction double, prob_one double"
    )


def test_tied_scores_golden(tied):
    assert m.roc_auc(tied, ["model"]).first().roc_auc == pytest.approx(0.75)
    assert m.pr_auc(tied, ["model"]).first().auc_pr == pytest.approx(0.781845, abs=1e-6)
    pts = m.roc_curve(tied, ["model"]).orderBy(F.desc("threshold")).collect()
    assert pts[-1].tp == 4 and pts[-1].fp == 4
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(pts, pts[1:]))


def test_auc_of_reversed_score_is_complement(tied):
    flipped = tied.withColumn("prob_one", F.lit(1.0) - F.col("prob_one"))
    a = m.roc_auc(tied, ["model"]).first().roc_auc
    b = m.roc_auc(flipped, ["model"]).first().roc_auc
    assert a + b == pytest.approx(1.0)


def test_auc_null_when_a_class_is_missing(spark):
    df = spark.createDataFrame([("m", 1, 1.0, 0.7), ("m", 1, 0.0, 0.2)], "model string, Class int, prediction double, prob_one double")
    r = m.roc_auc(df, ["model"]).first()
    assert r.roc_auc is None and r.negatives == 0


def test_confusion_ratios_from_counts(spark):
    rows = [(1, 1.0)] * 74 + [(0, 1.0)] * 90 + [(0, 0.0)] * 56593 + [(1, 0.0)] * 18
    df = spark.createDataFrame(rows, "Class int, prediction double")
    r = m.confusion_counts(df, []).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (74, 90, 56593, 18)
    assert round(r.accuracy, 6) == 0.998098
    assert round(r.precision, 6) == 0.451220
    assert round(r.recall, 6) == 0.804348
    assert round(r.f1, 6) == 0.578125


def test_no_predicted_positives_and_empty_input(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.0)], "Class int, prediction double")
    r = m.confusion_counts(df, []).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (0.5, 0.0, 0.0, 0.0)
    e = m.confusion_counts(spark.createDataFrame([], "Class int, prediction double"), []).first()
    assert (e.tp, e.fp, e.tn, e.fn) == (0, 0, 0, 0) and e.accuracy is None and e.f1 is None


def test_binned_auc_within_tolerance(spark, mid_dir):
    exact = {r.model: r.roc_auc for r in ev.roc_auc_by_model_and_fold(spark, mid_dir).where("fold IS NULL").collect()}
    for r in ev.approx_roc_auc_binned(spark, mid_dir).collect():
        assert abs(r.roc_auc - exact[r.model]) <= 0.01


def test_binned_auc_falls_back_when_scores_crowd_one_bucket(spark):
    # made-up scores that all fall in one bucket, so the bound fails and the exact path runs
    rows = [("m", i % 2, 0.0, 0.5 + i * 1e-9) for i in range(200)]
    df = spark.createDataFrame(rows, "model string, Class int, prediction double, prob_one double")
    b = m.binned_roc_auc(df, ["model"]).first()
    assert b.error_bound > 0.01
    exact = m.roc_auc(df, ["model"]).first().roc_auc
    assert exact == pytest.approx(0.5 + 0.0025, abs=0.01)
