"""Fraud labels that arrive after their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.quality import VALID_LABELS
from cardsentry.schema import KEY, LABEL, LINEAGE


def last_labels(reports: DataFrame, key: str = KEY, label: str = LABEL, at: str = "reported_at") -> DataFrame:
    """The label reported last for each transaction, fraud if both labels came at that moment; other labels are ignored.

    The maximum of (time, label) does not depend on the order of the reports,
    and a report that comes twice changes nothing.
    """
    last = F.max(F.struct(at, label))[label]
    return reports.where(F.col(label).isin(*VALID_LABELS)).groupBy(key).agg(last.alias(label))


def attach_labels(stored: DataFrame, reports: DataFrame, labelled_path: str, waiting_path: str) -> DataFrame:
    """Writes the ``stored`` transactions with their labels, each distinct one once, and returns the written table.

    ``stored`` has no label column; a transaction that nobody reported gets a
    null one.  Reports whose transaction has not arrived are kept whole at
    ``waiting_path``, to be handed in again with the next reports.
    """
    once = stored.drop(LINEAGE).distinct()
    once.join(last_labels(reports), KEY, "left").write.mode("overwrite").parquet(labelled_path)
    reports.join(stored.select(KEY), KEY, "left_anti").write.mode("overwrite").parquet(waiting_path)
    return stored.sparkSession.read.parquet(labelled_path)
