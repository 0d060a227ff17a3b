"""Turning model scores into probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schema import LABEL, MODEL, PROB_ONE


def calibrate(known: DataFrame, asked: DataFrame, group: str = MODEL, label: str = LABEL, score: str = PROB_ONE) -> DataFrame:
    """Adds ``calibrated`` to ``asked``: the share of positives that ``known`` has at the row's score.

    Per group the shares are fitted by isotonic regression, so a higher score
    never gets a lower probability.  Between two known scores the value is
    interpolated; beyond them it stays constant.  A group without known rows
    gets null.  One model is fitted per group, so there should be few groups.
    """
    shares = known.groupBy(group, score).agg(F.avg((F.col(label) == 1).cast("double")).alias("_share"), F.count(F.lit(1)).cast("double").alias("_rows"))
    shares = shares.persist()
    try:
        names = [r[0] for r in shares.select(group).distinct().collect()]
        fit = IsotonicRegression(featuresCol=score, labelCol="_share", weightCol="_rows", predictionCol="calibrated")
        parts = [fit.fit(shares.where(F.col(group) == name)).transform(asked.where(F.col(group) == name)) for name in names]
    finally:
        shares.unpersist()
    return reduce(DataFrame.unionByName, parts, asked.where(~F.coalesce(F.col(group).isin(names), F.lit(False))).withColumn("calibrated", F.lit(None).cast("double")))
