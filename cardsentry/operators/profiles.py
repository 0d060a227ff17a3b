"""Distributions of many columns at once: pairwise correlation and drift over time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import is_missing
from cardsentry.operators.metrics import roc_curve
from cardsentry.operators.scaling import lower_quantiles
from cardsentry.schema import LABEL

#: Smallest share of a bin, so that an empty one does not make the index infinite.
LEAST_SHARE = 0.0001
BINS = 10
_SUMS = ["rows", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]
_ENDS = ["min_a", "max_a", "min_b", "max_b"]


def _pair_sums(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The sums (and ends) of every two columns over the rows in which both are finite: one row per pair."""
    held = np.isfinite(values)
    moved, have = np.where(held, values - centre, 0.0), held.astype(float)
    one, two = moved.T @ have, (moved * moved).T @ have
    low, high = np.where(held, values, np.inf), np.where(held, values, -np.inf)
    least = np.stack([low[held[:, b]].min(axis=0, initial=np.inf) for b in range(values.shape[1])], axis=1)
    most = np.stack([high[held[:, b]].max(axis=0, initial=-np.inf) for b in range(values.shape[1])], axis=1)
    tables = [have.T @ have, one, one.T, two, two.T, moved.T @ moved, least, most, least.T, most.T]
    a, b = np.triu_indices(values.shape[1], 1)
    return np.stack([a, b, *(t[a, b] for t in tables)])


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson's correlation of every two ``columns``, each over the rows in which both are finite.

    One pass takes the columns' means, the next adds up products of the
    distances from them for all pairs at once, so that large offsets cost no
    digits.  Returns ``column_a``, ``column_b`` (in the given order), ``rows``
    and ``correlation``, null for fewer than two rows or a constant column.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c))
    centre = np.array([x or 0.0 for x in numbers.agg(*[F.avg(finite(c)) for c in columns]).first()])
    names = ["a", "b", *_SUMS, *_ENDS]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _pair_sums(values, centre)], names=names)

    sums = numbers.mapInArrow(work, ", ".join(f"{n} double" for n in names)).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("min") else F.max)(c).alias(c) for c in _ENDS])
    spread = lambda one, other, both: F.col(both) - F.col(one) * F.col(other) / F.col("rows")
    ratio = spread("sum_a", "sum_b", "sum_ab") / F.sqrt(spread("sum_a", "sum_a", "sum_aa")) / F.sqrt(spread("sum_b", "sum_b", "sum_bb"))
    varies = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    found = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    every = df.sparkSession.createDataFrame([(float(a), float(b), columns[a], columns[b]) for a in range(len(columns)) for b in range(a + 1, len(columns))],
                                            "a double, b double, column_a string, column_b string")
    return every.join(sums, ["a", "b"], "left").select("column_a", "column_b", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), found.alias("correlation"))


def drift(df: DataFrame, columns: Sequence[str], period: str, baseline: int = 0) -> DataFrame:
    """How far each column's distribution in every later period lies from that of the baseline period.

    The baseline's values are cut into ten bins of equal size at exact ranks.
    ``psi`` (the population stability index) adds up (a - b) * ln(a / b) over
    the bins, where a and b are the bin's shares of the period's and the
    baseline's values.  Null and NaN are missing values, infinities are values.
    Returns ``period``, ``column_name``, ``rows``, ``missing_rows`` and ``psi``,
    which is null when either period has no values.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    first = df.where(F.col(period) == baseline).select(entries.alias("e")).select("e.*").where(~is_missing("value"))
    cuts: dict[str, list[float]] = {c: [] for c in columns}
    for r in lower_quantiles(first, "value", [i / BINS for i in range(1, BINS)], ["column_name"]).collect():
        cuts[r.column_name].append(r.value)
    place = lambda c: sum(((F.col(c) > F.lit(cut)).cast("int") for cut in cuts[c]), F.lit(0))
    binned = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(c), place(c)).alias("bin")) for c in columns]))
    counts = df.where(F.col(period) >= baseline).select(period, binned.alias("e")).groupBy(period, "e.column_name", "e.bin").agg(F.count(F.lit(1)).alias("n"))
    wide = counts.groupBy(period, "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("n"))), F.lit(0)).alias("missing_rows"),
        *[F.coalesce(F.sum(F.when(F.col("bin") == b, F.col("n"))), F.lit(0)).alias(f"bin_{b}") for b in range(BINS)])
    before = wide.where(F.col(period) == baseline).select("column_name", *[F.col(c).alias(f"_{c}") for c in ("rows", *(f"bin_{b}" for b in range(BINS)))])
    share = lambda n, rows: F.greatest(F.try_divide(F.col(n).cast("double"), F.col(rows)), F.lit(LEAST_SHARE))
    pairs = [(share(f"bin_{b}", "rows"), share(f"_bin_{b}", "_rows")) for b in range(BINS)]
    psi = F.when((F.col("rows") > 0) & (F.col("_rows") > 0), sum(((a - b) * F.ln(a / b) for a, b in pairs), F.lit(0.0)))
    return wide.where(F.col(period) > baseline).join(before, "column_name", "left").select(period, "column_name", "rows", "missing_rows", psi.alias("psi"))


def compare_classes(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Each column's finite values described for genuine (label 0) and fraud (label 1) rows, and how far the two differ.

    Returns ``column_name``; for either class ``rows``, ``mean``, ``stddev``
    (of a sample) and ``median`` (the lower one); and ``separation``, the
    largest gap between the two classes' shares of values up to any point (the
    Kolmogorov-Smirnov distance), null when a class has no values.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = df.select(label, entries.alias("e")).select(label, "e.*").where(F.abs("value") < F.lit(float("inf")))  # false for NaN, the largest value
    facts = [F.count("value").alias("rows"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")]
    medians = lower_quantiles(values, "value", [0.5], ["column_name", label]).select("column_name", label, F.col("value").alias("median"))
    per_class = values.groupBy("column_name", label).agg(*facts).join(medians, ["column_name", label])
    names = [(side, y, c) for side, y in (("genuine", 0), ("fraud", 1)) for c in ("rows", "mean", "stddev", "median")]
    wide = per_class.groupBy("column_name").agg(*[F.max(F.when(F.col(label) == y, F.col(c))).alias(f"{side}_{c}") for side, y, c in names])
    gaps = roc_curve(values, ["column_name"], label, "value").groupBy("column_name").agg(F.max(F.abs(F.col("tpr") - F.col("fpr"))).alias("separation"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(wide, "column_name", "left").join(gaps, "column_name", "left").na.fill(0, ["genuine_rows", "fraud_rows"])
