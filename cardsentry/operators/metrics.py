"""Classification metrics over scored rows, grouped by any keys.

Inputs are scored rows with a 0/1 label, a 0.0/1.0 predicted label and a
positive-class score.  Group keys may be null (holdout rows have no fold):
Spark groups nulls together, and joins here are null-safe.

* Confusion counts and ratios are one conditional aggregation per group.
* Curve and area metrics first collapse rows to one row per (group, distinct
  score) with positive and negative counts (map-side combined), then take
  running totals with :func:`cardsentry.operators.ranking.running_totals`,
  which splits each group into order-preserving score buckets, so a group
  with many distinct scores never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import count_where, harmonic_mean_or_zero, ratio, ratio_or_zero
from cardsentry.functions.ordering import order_key
from cardsentry.operators.ranking import _null_safe_join, running_totals
from cardsentry.schema import KEY, LABEL, MODEL, PREDICTION, PROB_ONE

SCORE_COLUMNS = [KEY, MODEL, "fold", LABEL, PREDICTION, PROB_ONE]


def distinct_scores(scored: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Scored rows with retried copies removed.

    Copies of a (transaction, model) score are equal on every column, so a
    distinct over the needed columns keeps one of each; the aggregation has no
    aggregate functions, so it stays a hash aggregate with map-side combine.
    """
    return scored.select(*columns).distinct()


def confusion_counts(
    scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """tp, fp, tn, fn and accuracy, precision, recall, f1 per group.

    Accuracy is rows with label = prediction over all rows; the other three
    ratios are 0.0 on a zero denominator.  On an ungrouped empty input the
    counts are 0 and every ratio is null.
    """
    y, p = F.col(label), F.col(prediction)
    agg = (scored.groupBy(*group_cols) if group_cols else scored).agg(
        count_where((y == F.lit(1)) & (p == F.lit(1.0))).alias("tp"),
        count_where((y == F.lit(0)) & (p == F.lit(1.0))).alias("fp"),
        count_where((y == F.lit(0)) & (p == F.lit(0.0))).alias("tn"),
        count_where((y == F.lit(1)) & (p == F.lit(0.0))).alias("fn"),
        count_where(y.cast("double") == p).alias("_hits"),
        F.count(F.lit(1)).alias("_rows"),
    )
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    empty = F.col("_rows") == F.lit(0)
    return agg.select(
        *group_cols,
        "tp",
        "fp",
        "tn",
        "fn",
        ratio(F.col("_hits"), F.col("_rows")).alias("accuracy"),
        F.when(empty, F.lit(None)).otherwise(precision).cast("double").alias("precision"),
        F.when(empty, F.lit(None)).otherwise(recall).cast("double").alias("recall"),
        F.when(empty, F.lit(None)).otherwise(harmonic_mean_or_zero(precision, recall)).cast("double").alias("f1"),
    )


def score_counts(
    scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE
) -> DataFrame:
    """One row per (group, distinct score): pos and neg counts."""
    return scored.groupBy(*group_cols, score).agg(
        count_where(F.col(label) == F.lit(1)).alias("pos"),
        count_where(F.col(label) == F.lit(0)).alias("neg"),
    )


def _with_totals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("P"), F.sum("neg").cast("bigint").alias("N")
    )
    return _null_safe_join(counts, totals, list(group_cols))


def threshold_points(
    scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE
) -> DataFrame:
    """Per (group, distinct score t): pos, neg at t, and tp, fp = rows with score >= t, and P, N."""
    counts = score_counts(scored, group_cols, label, score)
    cum = running_totals(counts, group_cols, score, ["pos", "neg"], order_key(score), descending=True)
    cum = cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    return _with_totals(cum, group_cols)


def roc_curve(scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """ROC points at every distinct score: threshold, tp, fp, tpr = tp/P, fpr = fp/N."""
    pts = threshold_points(scored, group_cols, label, score)
    return pts.select(
        *group_cols,
        F.col(score).alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        ratio(F.col("tp"), F.col("P")).alias("tpr"),
        ratio(F.col("fp"), F.col("N")).alias("fpr"),
    )


def pr_curve(scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """Precision-recall points at every distinct score: precision = tp/(tp+fp), recall = tp/P."""
    pts = threshold_points(scored, group_cols, label, score)
    return pts.select(
        *group_cols,
        F.col(score).alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("P")).alias("recall"),
    )


def best_thresholds(scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """Per group, the score from which on flagging rows gives the highest F1, and that F1: ``threshold``, ``best_f1``.

    Of equal F1 the higher threshold wins.  F1 is 2 tp / (2 tp + fp + fn), 0.0 on a zero denominator.
    """
    f1 = ratio_or_zero(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P"))
    best = F.max(F.struct(f1.alias("f1"), F.col(score).alias("threshold"))).alias("best")
    found = threshold_points(scored, group_cols, label, score).groupBy(*group_cols).agg(best)
    return found.select(*group_cols, "best.threshold", F.col("best.f1").alias("best_f1"))


def pr_auc(scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """Trapezoid area under the precision-recall curve, per group: positives, auc_pr.

    Points run from the highest threshold down, with (recall 0, precision at
    the highest threshold) in front.  The previous point of threshold t has
    counts (tp - pos_t, fp - neg_t), so each trapezoid is computed from its own
    row without a lag over an ordered group.
    """
    counts = score_counts(scored, group_cols, label, score)
    pts = running_totals(counts, group_cols, score, ["pos", "neg"], order_key(score), descending=True)
    pts = pts.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp == F.lit(0), prec).otherwise(prev_tp / (prev_tp + prev_fp))
    area = F.col("pos").cast("double") * (prec + prev_prec) / F.lit(2.0)
    per_group = pts.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum(area).alias("_area")
    )
    return per_group.select(
        *group_cols,
        F.col("positives").cast("bigint").alias("positives"),
        ratio(F.col("_area"), F.col("positives")).alias("auc_pr"),
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """Exact ROC AUC per group, ties counting half: positives, negatives, roc_auc.

    AUC = sum over scores of pos(s) * (negatives below s + neg(s) / 2), over P * N;
    null when a class is absent.
    """
    counts = score_counts(scored, group_cols, label, score)
    # Both count columns go through the running totals so that every branch of
    # the plan reads the same per-score aggregate, and its shuffle is reused.
    cum = running_totals(counts, group_cols, score, ["pos", "neg"], order_key(score), descending=False)
    wins = F.col("pos").cast("double") * (F.col("cum_neg").cast("double") - F.col("neg").cast("double") / F.lit(2.0))
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    return agg.select(
        *group_cols,
        "positives",
        "negatives",
        ratio(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives").cast("double")).alias("roc_auc"),
    )


def binned_roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    mantissa_bits: int = 12,
    label: str = LABEL,
    score: str = PROB_ONE,
) -> DataFrame:
    """ROC AUC from score buckets, with a bound on its error.

    Scores are cut into order-preserving buckets (the float exponent and
    ``mantissa_bits`` leading mantissa bits: 4,096 slices per power of two).
    Pairs in different buckets are ordered exactly; pairs within a bucket
    count half, so the error is at most ``error_bound`` =
    sum_b pos_b * neg_b / (2 * P * N).  One aggregation of the rows, then a
    window over the small bucket table.
    """
    b = scored.select(
        *group_cols,
        order_key(score, mantissa_bits).alias("_b"),
        F.col(label).alias("_y"),
    ).groupBy(*group_cols, "_b").agg(
        count_where(F.col("_y") == F.lit(1)).alias("pos"),
        count_where(F.col("_y") == F.lit(0)).alias("neg"),
    )
    below = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = b.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("_neg_below") + F.col("neg") / F.lit(2.0))).alias("_wins"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("_tied"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *group_cols,
        "positives",
        "negatives",
        ratio(F.col("_wins"), pn).alias("roc_auc"),
        ratio(F.col("_tied"), F.lit(2.0) * pn).alias("error_bound"),
    )


def rank_models(board: DataFrame, by: str = "roc_auc", name: str = MODEL, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank``: 1 = highest ``by``, nulls last, ties by ``name`` ascending.

    The board has one row per model, so the unpartitioned window is small.
    """
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col(name).asc())
    return board.withColumn(rank_col, F.row_number().over(w).cast("int"))


def calibration(
    scored: DataFrame, group_cols: Sequence[str], bins: int = 10, label: str = LABEL, score: str = PROB_ONE
) -> DataFrame:
    """Reliability table: per group and equal-width score bin, rows, mean score and observed rate.

    Bin b holds scores in [b/bins, (b+1)/bins), the top bin also 1.0.  A
    well-calibrated model has mean_score close to fraud_rate in every bin.
    One aggregation, combined map-side.
    """
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    exact = F.col(score).try_cast("decimal(18,12)")  # a decimal sum does not depend on the order of rows
    per_bin = scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        ratio(F.sum(exact).cast("double"), F.count(exact)).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
    )
    return per_bin.select(
        *group_cols,
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + F.lit(1)) / F.lit(float(bins))).alias("bin_high"),
        "rows",
        "mean_score",
        "fraud_rate",
    )
