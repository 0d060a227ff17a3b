"""Class counts, prevalence and class weights for rare-event training.

Two weightings are used:

* ratio weighting - positives weigh negatives / positives, negatives 1;
* balanced weighting - each row of class c weighs n / (2 * n_c), so that both
  classes weigh n / 2 in total.

Weights are computed from training rows only, as one small aggregate, and
applied as a projection with the weights as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import count_where, ratio
from cardsentry.schema import LABEL

WEIGHT_COL = "weight"


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: n_samples, negatives, positives, fraud_ratio, pos_weight."""
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        count_where(F.col(label) == F.lit(0)).alias("negatives"),
        count_where(F.col(label) == F.lit(1)).alias("positives"),
    )
    return counts.select(
        "n_samples",
        "negatives",
        "positives",
        ratio(F.col("positives"), F.col("n_samples")).alias("fraud_ratio"),
        ratio(F.col("negatives"), F.col("positives")).alias("pos_weight"),
    )


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per class present: class, rows, weight = n / (2 * rows)."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(label, "rows", ratio(total, F.lit(2) * F.col("rows")).alias("weight"))


def fold_class_weights(folded: DataFrame, fold_col: str = "fold", label: str = LABEL) -> DataFrame:
    """Class weights of the training rows of each fold (all rows not in that fold).

    Counts rows per (fold, class) once, then derives each fold's training
    counts as totals minus the fold's own: no row is read twice.
    """
    per_fold = folded.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(F.col(label) == F.lit(0)).alias("_neg"),
        count_where(F.col(label) == F.lit(1)).alias("_pos"),
    )
    everything = Window.partitionBy()
    train = per_fold.select(
        fold_col,
        (F.sum("_n").over(everything) - F.col("_n")).cast("bigint").alias("n"),
        (F.sum("_neg").over(everything) - F.col("_neg")).cast("bigint").alias("negatives"),
        (F.sum("_pos").over(everything) - F.col("_pos")).cast("bigint").alias("positives"),
    )
    return train.select(
        fold_col,
        "n",
        "negatives",
        "positives",
        ratio(F.col("negatives"), F.col("positives")).alias("pos_weight"),
        ratio(F.col("n"), F.lit(2) * F.col("negatives")).alias("weight_neg"),
        ratio(F.col("n"), F.lit(2) * F.col("positives")).alias("weight_pos"),
    )


@dataclass(frozen=True)
class ClassWeights:
    """Per-class row weights fitted on training rows."""

    negatives: int
    positives: int
    weight_neg: float
    weight_pos: float
    scheme: str

    @classmethod
    def fit(cls, train: DataFrame, scheme: str = "pos_ratio", label: str = LABEL) -> "ClassWeights":
        """Counts the classes of ``train`` (one aggregate) and derives the weights.

        ``scheme`` is ``pos_ratio`` (positives weigh negatives/positives) or
        ``balanced`` (n / (2 * n_c)).  Raises when a class is missing, since
        neither weighting is defined then.
        """
        row = train.agg(
            count_where(F.col(label) == F.lit(0)).alias("neg"),
            count_where(F.col(label) == F.lit(1)).alias("pos"),
        ).first()
        neg, pos = int(row["neg"]), int(row["pos"])
        if neg == 0 or pos == 0:
            raise ValueError(
                f"training rows need both classes: {neg} negatives and {pos} positives"
            )
        if scheme == "pos_ratio":
            return cls(neg, pos, 1.0, neg / pos, scheme)
        if scheme == "balanced":
            n = neg + pos
            return cls(neg, pos, n / (2.0 * neg), n / (2.0 * pos), scheme)
        raise ValueError(f"unknown weighting scheme {scheme!r}")

    def column(self, label: str = LABEL) -> Column:
        """The row weight as an expression over the label."""
        return F.when(F.col(label) == F.lit(1), F.lit(self.weight_pos)).otherwise(F.lit(self.weight_neg))

    def apply(self, df: DataFrame, label: str = LABEL, weight_col: str = WEIGHT_COL) -> DataFrame:
        """Adds ``weight_col``."""
        return df.withColumn(weight_col, self.column(label))
