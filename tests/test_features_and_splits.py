"""Splits, scaling and assembly against SQL, brute force and golden cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.functions.draws import seeded_draw
from cardsentry.operators import sampling as s
from cardsentry.operators import scaling as sc
from cardsentry.plans import features as fp
from oracle import duckdb_over


def test_draw_is_the_portable_md5_value(spark):
    got = spark.range(1).select(seeded_draw(F.lit(123), 42, "holdout").alias("d")).first().d
    want = duckdb_over("/nonexistent").execute(
        "SELECT ('0x' || substr(md5('holdout:42:123'), 1, 15))::BIGINT"
    ).fetchone()[0]
    assert got == want


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("txn_id"), (F.col("id") % 37 == 0).cast("int").alias("Class"))
    a = s.stratified_split(df.repartition(1)).where("split = 'test'").select("txn_id")
    b = s.stratified_split(df.repartition(13, "txn_id")).where("split = 'test'").select("txn_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stratified_quotas_and_fold_sizes(spark):
    df = spark.range(0, 2003).select(F.col("id").alias("txn_id"), (F.col("id") % 50 == 0).cast("int").alias("Class"))
    counts = {(r.split, r.Class): r.rows for r in s.split_class_counts(s.stratified_split(df)).collect()}
    n1 = 2003 // 50 + 1
    n0 = 2003 - n1
    assert counts[("test", 1)] == int(np.floor(0.2 * n1 + 0.5))
    assert counts[("test", 0)] == int(np.floor(0.2 * n0 + 0.5))
    folds = s.stratified_folds(df).groupBy("Class", "fold").count().collect()
    for r in folds:
        n = n1 if r.Class == 1 else n0
        assert r["count"] == -(-(n - r.fold) // 5)


def test_exact_quartiles_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "Amount double")
    r = sc.robust_stats(df).first()
    assert (r.n, r.q1, r.median, r.q3, r.iqr) == (4, 1.0, 2.0, 3.0, 2.0)
    fit = sc.ScalerFit.from_stats(sc.robust_stats(df))
    got = [x.amount_scaled for x in fit.transform(df.where("NOT isnan(Amount)")).orderBy("Amount").collect()]
    assert got[1:] == [-0.5, 0.0, 0.5, 4.0]


def test_interpolated_quartiles_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "Amount double")
    r = sc.interpolated_stats(df).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_zero_iqr_rules(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (9.0,)], "Amount double")
    exact = sc.ScalerFit.from_stats(sc.robust_stats(df))
    assert {r.amount_scaled for r in exact.transform(df).collect()} == {0.0}
    centred = sc.ScalerFit.from_stats(sc.interpolated_stats(df), centre_only_on_zero_iqr=True)
    assert sorted(r.amount_scaled for r in centred.transform(df).collect()) == [0.0, 0.0, 0.0, 0.0, 4.0]


def test_empty_scaler_fit(spark):
    df = spark.createDataFrame([], "Amount double")
    r = sc.robust_stats(df).first()
    assert r.n == 0 and r.median is None and r.iqr is None


def test_quantiles_brute_force_with_ties_and_infinity(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(3, 2, 3000), 1).tolist() + [float("inf")] * 5 + [0.0] * 40
    df = spark.createDataFrame([(v,) for v in vals], "Amount double")
    qs = (0.01, 0.25, 0.5, 0.75, 0.99)
    got = {round(r.q, 4): r.value for r in sc.lower_quantiles(df, "Amount", qs).collect()}
    srt = sorted(vals)
    for q in qs:
        k = max(1, int(np.ceil(round(q * len(srt), 9))))
        assert got[q] == srt[k - 1]


def _rank_bounds(values, x):
    srt = sorted(values)
    lo = srt.index(x) + 1
    hi = len(srt) - srt[::-1].index(x)
    return lo, hi
