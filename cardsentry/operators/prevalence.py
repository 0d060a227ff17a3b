"""Fraud prevalence by the day the card was used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import count_where, ratio
from cardsentry.schema import LABEL, TIME

# Day zero of the export's Time column: Time counts seconds from its midnight (UTC).
EXPORT_EPOCH = "2024-03-01"
SECONDS_PER_DAY = 86400


def event_day(time_col: str = TIME, epoch: str = EXPORT_EPOCH) -> Column:
    """The calendar day of an event: epoch plus floor(Time / 86400) days."""
    days = F.floor(F.col(time_col) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_add(F.lit(epoch).cast("date"), days)


def daily_prevalence(df: DataFrame, time_col: str = TIME, label: str = LABEL, epoch: str = EXPORT_EPOCH) -> DataFrame:
    """Per event day: rows, positives and fraud_ratio.

    Rows land on the day of their event, whatever file brought them; the
    aggregation is partial per task, so a busy day is no hot key.
    """
    per_day = df.groupBy(event_day(time_col, epoch).alias("event_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_where(F.col(label) == F.lit(1)).alias("positives"),
    )
    return per_day.withColumn("fraud_ratio", ratio(F.col("positives"), F.col("rows")))
