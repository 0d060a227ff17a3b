"""Amount scaling and feature assembly over silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import scaling as sc
from cardsentry.operators.quality import valid_amount
from cardsentry.operators.assembly import ColumnRoles, FeatureBuilder, skip_report
from cardsentry.plans.quality import SILVER_ROWS_SQL, silver
from cardsentry.plans.splits import cv_rows
from cardsentry.plans.tables import column_roles, transactions
from cardsentry.schema import AMOUNT, FEATURES, FOLD, KEY, LABEL
from cardsentry.session import materialize

_AMOUNT_SQL = '"Amount"'


def _disc(q: float) -> str:
    return f"(SELECT x FROM r WHERE rk = greatest(ceil({q} * n), 1))"


ROBUST_SCALER_STATS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
v AS (SELECT {_AMOUNT_SQL} AS x FROM silver WHERE NOT isnan({_AMOUNT_SQL})),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rk, count(*) OVER () AS n FROM v)
SELECT 'Amount' AS column_name, (SELECT count(*) FROM v) AS n,
       {_disc(0.25)} AS q1, {_disc(0.5)} AS median, {_disc(0.75)} AS q3,
       {_disc(0.75)} - {_disc(0.25)} AS iqr
"""


def robust_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, median and IQR of silver amounts (NaN left out)."""
    return sc.robust_stats(silver(spark, data_dir, stored=True, columns=[AMOUNT]), AMOUNT)


ROBUST_SCALE_AMOUNT_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
v AS (SELECT {_AMOUNT_SQL} AS x FROM silver WHERE NOT isnan({_AMOUNT_SQL})),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rk, count(*) OVER () AS n FROM v),
s AS (SELECT {_disc(0.5)} AS median, {_disc(0.75)} - {_disc(0.25)} AS iqr)
SELECT txn_id, {_AMOUNT_SQL}, CASE WHEN s.iqr = 0 THEN 0.0 ELSE ({_AMOUNT_SQL} - s.median) / s.iqr END AS amount_scaled
FROM silver, s WHERE NOT isnan({_AMOUNT_SQL})
"""


def robust_scale_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver amounts scaled by the exact median and IQR (0.0 everywhere when the IQR is 0)."""
    rows = silver(spark, data_dir, stored=True, columns=[KEY, AMOUNT]).where(~F.isnan(AMOUNT))
    fit = sc.ScalerFit.from_stats(sc.robust_stats(rows, AMOUNT))
    return fit.transform(rows.select(KEY, AMOUNT))


INTERPOLATED_ROBUST_SCALE_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
v AS (SELECT * FROM silver WHERE NOT isnan({_AMOUNT_SQL}) AND NOT isinf({_AMOUNT_SQL})),
s AS (SELECT quantile_cont({_AMOUNT_SQL}, 0.5) AS median,
             quantile_cont({_AMOUNT_SQL}, 0.75) - quantile_cont({_AMOUNT_SQL}, 0.25) AS iqr FROM v)
SELECT txn_id, {_AMOUNT_SQL},
       CASE WHEN s.iqr = 0 THEN {_AMOUNT_SQL} - s.median ELSE ({_AMOUNT_SQL} - s.median) / s.iqr END AS amount_scaled
FROM v, s
"""


def interpolated_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver finite amounts scaled by interpolated quartiles; only centred when the IQR is 0."""
    rows = silver(spark, data_dir, stored=True, columns=[KEY, AMOUNT]).where(~F.isnan(AMOUNT) & (F.abs(AMOUNT) != F.lit(float("inf"))))
    fit = sc.ScalerFit.from_stats(sc.interpolated_stats(rows, AMOUNT), centre_only_on_zero_iqr=True)
    return fit.transform(rows.select(KEY, AMOUNT))


def approx_robust_scaler_stats(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a one-pass sketch: rank error about n / accuracy; n exact."""
    return sc.approx_stats(silver(spark, data_dir), AMOUNT, accuracy)


CLASS_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles_by_class(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch percentiles of finite silver amounts per class: Class, q, rows, amount."""
    rows = silver(spark, data_dir).where(~F.isnan(AMOUNT) & (F.abs(AMOUNT) != F.lit(float("inf"))))
    per_class = rows.groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(AMOUNT, list(CLASS_PERCENTILES), accuracy).alias("_qs"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in CLASS_PERCENTILES]).alias("q"), F.col("_qs").alias("amount"))
    return per_class.select(LABEL, "rows", F.inline(pairs)).select(LABEL, "q", "rows", "amount")


def feature_roles(spark: SparkSession, data_dir: str) -> ColumnRoles:
    """Column roles of ``data_dir``'s role table."""
    return ColumnRoles.from_table(column_roles(spark, data_dir))


_FEATURE_LIST = ", ".join(f'"{c}"' for c in FEATURES[:-1])

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
v AS (SELECT {_AMOUNT_SQL} AS x FROM silver WHERE NOT isnan({_AMOUNT_SQL})),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rk, count(*) OVER () AS n FROM v),
s AS (SELECT {_disc(0.5)} AS median, {_disc(0.75)} - {_disc(0.25)} AS iqr)
SELECT txn_id, "Class",
       list_value({_FEATURE_LIST},
                  CASE WHEN s.iqr = 0 THEN 0.0 ELSE ({_AMOUNT_SQL} - s.median) / s.iqr END) AS features
FROM silver, s
WHERE {" AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in FEATURES)}
"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of feature-ready silver rows: passthrough columns, then scaled amount."""
    rows = silver(spark, data_dir, stored=True)
    builder = FeatureBuilder.fit(rows, feature_roles(spark, data_dir))
    return builder.transform(rows).select(KEY, LABEL, "features")


ASSEMBLY_SKIP_REPORT_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE " + chr(34) + c + chr(34) + " IS NULL OR isnan(" + chr(34) + c + chr(34) + ")) AS skipped_rows FROM silver" for c in FEATURES)}
UNION ALL SELECT 'ANY', count(*) FILTER (WHERE NOT ({" AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in FEATURES)})) FROM silver
"""


def assembly_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that assembly skips for a null or NaN, per feature and overall."""
    return skip_report(silver(spark, data_dir), FEATURES)


FOLD_SCALER_STATS_SQL = """
WITH cv AS (SELECT DISTINCT txn_id, fold FROM scored_txns WHERE fold IS NOT NULL),
amt AS (SELECT DISTINCT txn_id, "Amount" FROM card_txns
        WHERE "Amount" >= 0 AND NOT isnan("Amount") AND NOT isinf("Amount")),
f AS (SELECT DISTINCT fold FROM cv),
x AS (SELECT cv.fold, a."Amount" AS x FROM cv JOIN amt a ON a.txn_id = cv.txn_id),
t AS (SELECT f.fold, x.x FROM f LEFT JOIN x ON x.fold <> f.fold)
SELECT fold, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM t GROUP BY fold
"""


def fold_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated amount scaling refitted on each fold's training rows (the other folds).

    Each cross-validation row is listed once per training set it belongs to
    (k - 1 of them); the copies exist only map-side, before the partial
    aggregations of the quantile search.  The fold ids (at most k values) are
    read to the driver first.  A transaction's amount comes from its valid
    raw rows' valid amounts, whatever their other columns hold; should copies
    disagree, each distinct finite amount counts as a row.  A fold without
    training rows has n = 0 and no statistics.
    """
    folds = cv_rows(spark, data_dir).select(KEY, FOLD)
    finite = ~F.isnan(AMOUNT) & (F.abs(AMOUNT) != F.lit(float("inf")))
    amounts = transactions(spark, data_dir).where(valid_amount() & finite).select(KEY, AMOUNT).distinct()
    cv = materialize(folds.join(amounts, KEY))
    ids = sorted(r[0] for r in folds.select(FOLD).distinct().collect())
    fold_ids = F.array(*[F.lit(k) for k in ids]) if ids else F.array().cast("array<int>")
    train_sets = cv.withColumn("_folds", fold_ids).select(
        F.explode(F.filter("_folds", lambda k: k != F.col(FOLD))).alias("train_fold"), AMOUNT
    )
    wide = sc.interpolated_stats(train_sets, AMOUNT, ["train_fold"])
    every = spark.createDataFrame([(k,) for k in ids], "train_fold int")
    return every.join(wide, "train_fold", "left").select(
        F.col("train_fold").alias(FOLD),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
