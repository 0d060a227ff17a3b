"""Cleaning rules and quality reports against their SQL statements and golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import quality as q
from cardsentry.operators.silver import silver_rows
from cardsentry.plans import quality as plans
from oracle import assert_same_rows

REPORTS = [
    (plans.filter_valid_amount, plans.VALID_AMOUNT_ROWS_SQL),
    (plans.filter_valid_label, plans.VALID_LABEL_ROWS_SQL),
    (plans.distinct_full_rows, plans.DISTINCT_FULL_ROWS_SQL),
    (plans.count_duplicate_rows, plans.DUPLICATE_COUNTS_SQL),
    (plans.count_rule_violations, plans.RULE_VIOLATIONS_SQL),
    (plans.column_null_profile, plans.NULL_PROFILE_SQL),
    (plans.data_quality_summary, plans.DATA_QUALITY_SUMMARY_SQL),
    (plans.quality_by_source_file, plans.QUALITY_BY_SOURCE_FILE_SQL),
    (plans.stage_row_counts, plans.STAGE_ROW_COUNTS_SQL),
    (plans.preview_rows, plans.PREVIEW_ROWS_SQL),
    (plans.class_balance, plans.CLASS_BALANCE_SQL),
    (plans.balanced_class_weights, plans.BALANCED_CLASS_WEIGHTS_SQL),
    (plans.daily_prevalence, plans.DAILY_PREVALENCE_SQL),
    (plans.merchant_prevalence, plans.MERCHANT_PREVALENCE_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


def test_amount_and_label_rules(spark):
    df = spark.createDataFrame(
        [(1, -1.0, 0), (2, 0.0, 1), (3, None, 2), (4, float("nan"), None), (5, float("inf"), 0), (6, float("-inf"), 1)],
        "id long, Amount double, Class int",
    )
    kept = sorted(r.id for r in q.filter_valid_amount(df).collect())
    assert kept == [2, 4, 5]
    assert sorted(r.id for r in q.filter_valid_label(df).collect()) == [1, 2, 5, 6]
    v = q.rule_violations(df).first().asDict()
    assert v == {"invalid_amount": 2, "null_amount": 1, "nan_amount": 1, "invalid_class": 1, "null_class": 1}


def test_distinct_treats_nan_null_and_signed_zero_as_equal(spark):
    df = spark.createDataFrame(
        [(float("nan"),), (float("nan"),), (None,), (None,), (0.0,), (-0.0,)], "x double"
    )
    assert q.distinct_rows(df).count() == 3


def test_silver_keeps_earliest_file_copy(spark):
    rows = [
        (1, 5.0, 0, "b.csv"),
        (1, 5.0, 0, "a.csv"),
        (1, 5.0, 0, "a.csv"),
        (2, float("nan"), 1, "c.csv"),
        (2, float("nan"), 1, "b.csv"),
        (3, -1.0, 0, "a.csv"),
        (4, 2.0, 2, "a.csv"),
    ]
    df = spark.createDataFrame(rows, "txn_id long, Amount double, Class int, src_file string")
    got = sorted((r.txn_id, r.src_file) for r in silver_rows(df).collect())
    assert got == [(1, "a.csv"), (2, "b.csv")]


def test_empty_input_reports(spark):
    from cardsentry.schema import RAW_SCHEMA

    empty = spark.createDataFrame([], RAW_SCHEMA)
    s = q.quality_summary(empty).first().asDict()
    assert s["input_rows"] == 0 and s["kept_rows"] == 0 and s["pct_removed"] is None
    prof = q.null_profile(empty).collect()
    assert len(prof) == 34 and all(r.rows == 0 and r.null_rows == 0 for r in prof)
    d = q.duplicate_counts(empty).first().asDict()
    assert d == {k: 0 for k in d}


def test_quality_counts_are_one_pass(spark, mid_dir):
    """The summary needs one shuffle: a single aggregation over business tuples."""
    plan = plans.data_quality_summary(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1, plan
    assert F is not None
