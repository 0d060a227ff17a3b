"""Model evaluation and comparison over stored scores.

The score table holds, per model, holdout scores (fold null) and
out-of-fold cross-validation scores (fold 0-4).  Retried writes left exact
copies, which are removed first (:func:`distinct_scores`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import count_where, ratio
from cardsentry.operators import metrics as m
from cardsentry.operators.calibration import calibrate
from cardsentry.operators.quality import valid_amount
from cardsentry.plans.tables import scores, transactions
from cardsentry.schema import AMOUNT, FOLD, KEY, LABEL, MODEL, PREDICTION, PROB_ONE
from cardsentry.session import run_dir

PRODUCTION_MODEL = "boost_weighted"

# Distinct stored scores, in SQL.
DISTINCT_SCORES_SQL = (
    'SELECT DISTINCT txn_id, model, fold, "Class", prediction, prob_one FROM scored_txns'
)


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.distinct_scores(scores(spark, data_dir))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_scores(spark, data_dir).where(F.col(FOLD).isNull())


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_scores(spark, data_dir).where(F.col(FOLD).isNotNull())


def _confusion_sql(source: str, keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""
SELECT {sel}tp, fp, tn, fn, accuracy,
       CASE WHEN n = 0 THEN NULL WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN n = 0 THEN NULL WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN n = 0 THEN NULL WHEN tp = 0 THEN 0.0
            ELSE 2.0 * (tp::DOUBLE / (tp + fp)) * (tp::DOUBLE / (tp + fn)) / ((tp::DOUBLE / (tp + fp)) + (tp::DOUBLE / (tp + fn))) END AS f1
FROM (
  SELECT {sel}
         count(*) FILTER (WHERE "Class" = 1 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE "Class" = 0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE "Class" = 0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE "Class" = 1 AND prediction = 0.0) AS fn,
         CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE "Class" = prediction))::DOUBLE / count(*) END AS accuracy,
         count(*) AS n
  FROM ({source}) {grp}
)
"""


METRICS_BY_MODEL_AND_FOLD_SQL = _confusion_sql(DISTINCT_SCORES_SQL, "model, fold")


def metrics_by_model_and_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and F1 per model and fold (holdout: fold null)."""
    return m.confusion_counts(distinct_scores(spark, data_dir), [MODEL, FOLD])


HOLDOUT_METRICS_REPORT_SQL = _confusion_sql(
    f"SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE model = '{PRODUCTION_MODEL}' AND fold IS NULL", ""
)


def holdout_metrics_report(spark: SparkSession, data_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """One-row holdout metrics of the production model (zero counts, null ratios on no rows)."""
    rows = holdout_scores(spark, data_dir).where(F.col(MODEL) == F.lit(model))
    return m.confusion_counts(rows, [])


def _auc_sql(source: str, keys: str) -> str:
    return f"""
WITH s AS ({source}),
c AS (SELECT {keys}, prob_one,
             count(*) FILTER (WHERE "Class" = 1) AS pos, count(*) FILTER (WHERE "Class" = 0) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY {keys} ORDER BY prob_one ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM c)
SELECT {keys}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (cum_neg - neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM r GROUP BY {keys}
"""


ROC_AUC_BY_MODEL_AND_FOLD_SQL = _auc_sql(DISTINCT_SCORES_SQL, "model, fold")


def roc_auc_by_model_and_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) per model and fold, with class counts."""
    return m.roc_auc(distinct_scores(spark, data_dir), [MODEL, FOLD])


def _points_sql(kind: str) -> str:
    tail = (
        "CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS tpr, CASE WHEN N = 0 THEN NULL ELSE fp::DOUBLE / N END AS fpr"
        if kind == "roc"
        else "CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision, CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS recall"
    )
    return f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NULL),
c AS (SELECT model, prob_one, count(*) FILTER (WHERE "Class" = 1) AS pos, count(*) FILTER (WHERE "Class" = 0) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT model, prob_one,
             sum(pos) OVER (PARTITION BY model ORDER BY prob_one DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY prob_one DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM c)
SELECT model, prob_one AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, {tail} FROM r
"""


ROC_CURVE_POINTS_SQL = _points_sql("roc")
PR_CURVE_POINTS_SQL = _points_sql("pr")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC curve of each model at every distinct score threshold."""
    return m.roc_curve(holdout_scores(spark, data_dir), [MODEL])


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout precision-recall curve of each model at every distinct score threshold."""
    return m.pr_curve(holdout_scores(spark, data_dir), [MODEL])


PR_AUC_BY_MODEL_SQL = f"""
WITH p AS ({PR_CURVE_POINTS_SQL}),
o AS (SELECT *, lag(recall) OVER (PARTITION BY model ORDER BY threshold DESC) AS r0,
             lag(precision) OVER (PARTITION BY model ORDER BY threshold DESC) AS p0 FROM p)
SELECT model, max(tp)::BIGINT AS positives,
       CASE WHEN max(tp) = 0 THEN NULL
            ELSE sum((recall - coalesce(r0, 0.0)) * (precision + coalesce(p0, precision)) / 2.0) END AS auc_pr
FROM o GROUP BY model
"""


def pr_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's holdout precision-recall curve."""
    return m.pr_auc(holdout_scores(spark, data_dir), [MODEL])


AUC_TOLERANCE = 0.01


def approx_roc_auc_binned(
    spark: SparkSession, data_dir: str, tolerance: float = AUC_TOLERANCE, mantissa_bits: int = 12
) -> DataFrame:
    """Holdout ROC AUC per model from score buckets, within ``tolerance`` of the exact value.

    One aggregation gives each model's binned AUC and a bound on its error;
    the per-model bounds (one row per model) are read on the driver, and a
    model whose bound exceeds the tolerance is recomputed exactly, so the
    stated error always holds.
    """
    rows = holdout_scores(spark, data_dir)
    binned = m.binned_roc_auc(rows, [MODEL], mantissa_bits)
    loose = [r[MODEL] for r in binned.where(F.col("error_bound") > F.lit(tolerance)).select(MODEL).collect()]
    out = binned.where(~F.col(MODEL).isin(*loose)) if loose else binned
    out = out.select(MODEL, "positives", "negatives", "roc_auc")
    if loose:
        exact = m.roc_auc(rows.where(F.col(MODEL).isin(*loose)), [MODEL])
        out = out.unionByName(exact)
    return out


def _cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and CV fold: roc_auc, precision, recall, f1."""
    cv = cv_scores(spark, data_dir)
    auc = m.roc_auc(cv, [MODEL, FOLD]).select(MODEL, FOLD, "roc_auc")
    conf = m.confusion_counts(cv, [MODEL, FOLD]).select(MODEL, FOLD, "precision", "recall", "f1")
    return auc.join(conf, [MODEL, FOLD])


def leaderboard(fold_metrics: DataFrame) -> DataFrame:
    """Unweighted means over folds per model (nulls skipped), ranked by mean ROC AUC."""
    means = fold_metrics.groupBy(MODEL).agg(
        F.avg("roc_auc").alias("roc_auc"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )
    return m.rank_models(means)


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate models ranked by mean per-fold ROC AUC, with mean precision, recall and F1."""
    return leaderboard(_cv_fold_metrics(spark, data_dir))


_CV_FOLD_METRICS_SQL = f"""
WITH cv AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NOT NULL),
a AS ({_auc_sql("SELECT * FROM cv", "model, fold")}),
c AS ({_confusion_sql("SELECT * FROM cv", "model, fold")})
SELECT a.model, a.fold, a.roc_auc, c.precision, c.recall, c.f1 FROM a JOIN c USING (model, fold)
"""

CV_LEADERBOARD_SQL = f"""
WITH f AS ({_CV_FOLD_METRICS_SQL}),
b AS (SELECT model, avg(roc_auc) AS roc_auc, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
      FROM f GROUP BY model)
SELECT *, CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) AS INTEGER) AS rank FROM b
"""


def top_k_models(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The leaderboard rows with rank <= k."""
    return cv_leaderboard(spark, data_dir).where(F.col("rank") <= F.lit(k))


TOP_K_MODELS_SQL = f"SELECT * FROM ({CV_LEADERBOARD_SQL}) WHERE rank <= 2"

POOLED_OOF_CONFUSION_SQL = f"""
WITH top AS (SELECT model FROM ({CV_LEADERBOARD_SQL}) WHERE rank <= 2),
cells AS (SELECT model, c."Class", p.prediction FROM top, (VALUES (0), (1)) c("Class"), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(prediction)),
cv AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NOT NULL)
SELECT cells.model, cells."Class", cells.prediction, count(cv.txn_id) AS rows
FROM cells LEFT JOIN cv ON cv.model = cells.model AND cv."Class" = cells."Class" AND cv.prediction = cells.prediction
GROUP BY ALL
"""


def pooled_oof_confusion(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Actual-by-predicted counts of the top-k CV models, pooled over folds, empty cells as 0."""
    top = top_k_models(spark, data_dir, k).select(MODEL)
    cells = top.select(
        MODEL,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(y).cast("int").alias(LABEL), F.lit(p).alias(PREDICTION))
                    for y in (0, 1)
                    for p in (0.0, 1.0)
                ]
            )
        ),
    )
    counts = cv_scores(spark, data_dir).groupBy(MODEL, LABEL, PREDICTION).agg(F.count(F.lit(1)).alias("rows"))
    out = cells.join(counts, [MODEL, LABEL, PREDICTION], "left")
    return out.select(MODEL, LABEL, PREDICTION, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


HOLDOUT_LEADERBOARD_SQL = f"""
WITH h AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NULL),
a AS ({_auc_sql("SELECT * FROM h", "model")}),
p AS ({PR_AUC_BY_MODEL_SQL}),
c AS ({_confusion_sql("SELECT * FROM h", "model")}),
n AS (SELECT model, count(*) AS rows FROM h GROUP BY model),
b AS (SELECT a.model, n.rows, a.positives, a.roc_auc, p.auc_pr, c.precision, c.recall, c.f1
      FROM a JOIN n USING (model) JOIN p USING (model) JOIN c USING (model))
SELECT *, CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) AS INTEGER) AS rank FROM b
"""


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models compared on the holdout: ROC AUC, PR AUC, precision, recall and F1, ranked."""
    h = holdout_scores(spark, data_dir)
    auc = m.roc_auc(h, [MODEL])
    pr = m.pr_auc(h, [MODEL]).select(MODEL, "auc_pr")
    conf = m.confusion_counts(h, [MODEL]).select(MODEL, "precision", "recall", "f1")
    board = auc.join(pr, MODEL).join(conf, MODEL).select(
        MODEL,
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "positives",
        "roc_auc",
        "auc_pr",
        "precision",
        "recall",
        "f1",
    )
    return m.rank_models(board)


EXPORT_TEST_PREDICTIONS_SQL = f"""
SELECT txn_id, "Class", prediction, prob_one AS probability_one
FROM ({DISTINCT_SCORES_SQL}) WHERE model = '{PRODUCTION_MODEL}' AND fold IS NULL
"""

PREDICTIONS_CSV_SCHEMA = "txn_id bigint, Class int, prediction double, probability_one double"


def export_predictions(predictions: DataFrame, path: str) -> None:
    """Writes label, prediction and fraud probability as a header CSV folder, every row.

    Each task writes its own part file: no row passes through the driver.
    """
    predictions.write.mode("overwrite").option("header", True).csv(path)


def export_test_predictions(spark: SparkSession, data_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Exports the production model's holdout predictions as CSV and reads the export back."""
    rows = holdout_scores(spark, data_dir).where(F.col(MODEL) == F.lit(model)).select(
        KEY, LABEL, PREDICTION, F.col(PROB_ONE).alias("probability_one")
    )
    path = f"{run_dir(spark, 'export_test_predictions')}/predictions_csv"
    export_predictions(rows, path)
    return spark.read.schema(PREDICTIONS_CSV_SCHEMA).option("header", True).csv(path)


CALIBRATION_BINS_SQL = f"""
WITH h AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NULL),
b AS (SELECT model, CAST(least(floor(prob_one * 10), 9) AS INTEGER) AS bin, prob_one, "Class" FROM h)
SELECT model, bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high, count(*) AS rows,
       sum(prob_one::DECIMAL(18, 12))::DOUBLE / count(*) AS mean_score, avg("Class"::DOUBLE) AS fraud_rate
FROM b GROUP BY model, bin
"""


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Holdout reliability table per model: rows, mean fraud probability and observed fraud rate per score bin."""
    return m.calibration(holdout_scores(spark, data_dir), [MODEL], bins)


DECISION_THRESHOLDS_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
points AS (SELECT c.model, t.t, count(*) FILTER (WHERE "Class" = 1 AND prob_one >= t) AS tp, count(*) FILTER (WHERE "Class" = 0 AND prob_one >= t) AS fp,
                  count(*) FILTER (WHERE "Class" = 1) AS p
           FROM s c JOIN (SELECT DISTINCT model, prob_one AS t FROM s WHERE fold IS NOT NULL) t ON t.model = c.model WHERE fold IS NOT NULL GROUP BY ALL),
best AS (SELECT model, t AS threshold, CASE WHEN tp + fp + p = 0 THEN 0 ELSE 2.0 * tp / (tp + fp + p) END AS cv_f1 FROM points
         QUALIFY row_number() OVER (PARTITION BY model ORDER BY cv_f1 DESC, t DESC) = 1),
h AS (SELECT model, threshold, cv_f1,
             count(*) FILTER (WHERE "Class" = 1 AND prob_one >= threshold) AS tp, count(*) FILTER (WHERE "Class" = 0 AND prob_one >= threshold) AS fp,
             count(*) FILTER (WHERE "Class" = 0 AND prob_one < threshold) AS tn, count(*) FILTER (WHERE "Class" = 1 AND prob_one < threshold) AS fn,
             count(*) FILTER (WHERE "Class" = 1 AND prediction = 1) AS dtp, count(*) FILTER (WHERE "Class" <> prediction) AS wrong
      FROM best LEFT JOIN (SELECT * FROM s WHERE fold IS NULL) USING (model) GROUP BY ALL)
SELECT model, threshold, cv_f1, tp, fp, tn, fn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, coalesce(2 * dtp / nullif(2 * dtp + wrong, 0), 0) AS default_f1
FROM h
"""


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's best alert threshold on the cross-validation scores, and what it achieves on the holdout beside 0.5."""
    tuned = m.best_thresholds(cv_scores(spark, data_dir), [MODEL])
    rows = holdout_scores(spark, data_dir).join(tuned, MODEL)
    flagged = rows.withColumn("flagged", (F.col(PROB_ONE) >= F.col("threshold")).cast("double"))
    at_tuned = m.confusion_counts(flagged, [MODEL], prediction="flagged").drop("accuracy")
    default = m.confusion_counts(rows, [MODEL]).select(MODEL, F.col("f1").alias("default_f1"))
    found = tuned.withColumnRenamed("best_f1", "cv_f1").join(at_tuned, MODEL, "left").join(default, MODEL, "left")
    return found.na.fill(0, ["tp", "fp", "tn", "fn", "precision", "recall", "f1", "default_f1"])  # a model without holdout rows


FRAUD_VALUE_SQL = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) WHERE fold IS NULL),
a AS (SELECT txn_id, min("Amount") AS value FROM card_txns WHERE "Amount" >= 0 AND isfinite("Amount") GROUP BY txn_id),
v AS (SELECT model, count(*) FILTER (WHERE value IS NULL) AS unpriced_rows,
             coalesce(sum(value) FILTER (WHERE "Class" = 1 AND prediction = 1), 0) AS caught_amount,
             coalesce(sum(value) FILTER (WHERE "Class" = 1 AND prediction = 0), 0) AS missed_amount,
             coalesce(sum(value) FILTER (WHERE "Class" = 0 AND prediction = 1), 0) AS flagged_genuine_amount
      FROM s LEFT JOIN a USING (txn_id) GROUP BY model)
SELECT *, caught_amount / nullif(caught_amount + missed_amount, 0) AS caught_share FROM v
"""


def fraud_value_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model's holdout decisions are worth: fraud caught, fraud missed and genuine payments flagged, in money.

    Where copies of a transaction disagree on its amount, the smallest valid
    one counts; a transaction without any is unpriced.
    """
    priced = transactions(spark, data_dir).where(valid_amount() & (F.col(AMOUNT) < F.lit(float("inf"))))
    value = priced.groupBy(KEY).agg(F.min(AMOUNT).alias("value"))
    rows = holdout_scores(spark, data_dir).join(value, KEY, "left")

    def total(label: int, prediction: float) -> F.Column:
        asked = (F.col(LABEL) == label) & (F.col(PREDICTION) == prediction)
        return F.coalesce(F.sum(F.when(asked, F.col("value"))), F.lit(0.0))

    sums = rows.groupBy(MODEL).agg(
        count_where(F.col("value").isNull()).alias("unpriced_rows"),
        total(1, 1.0).alias("caught_amount"), total(1, 0.0).alias("missed_amount"), total(0, 1.0).alias("flagged_genuine_amount"))
    return sums.withColumn("caught_share", ratio(F.col("caught_amount"), F.col("caught_amount") + F.col("missed_amount")))


def calibrate_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real fraud probabilities of the holdout: class weights inflate the scores, and the cross-validation rows show by how much."""
    asked = holdout_scores(spark, data_dir).select(KEY, MODEL, PROB_ONE)
    return calibrate(cv_scores(spark, data_dir), asked)
