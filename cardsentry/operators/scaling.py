"""Robust scaling of the amount column: quartiles, median and IQR.

Three fits, one transform:

* :func:`robust_stats` - exact lower quartiles: the q-quantile is the smallest
  value with at least q*n values at or below it (rank ceil(q*n)); the
  production feature pipeline's scaler.
* :func:`interpolated_stats` - linear interpolation at position (n-1)*q of the
  sorted values; the model-selection scaler.
* :func:`approx_stats` - Spark's Greenwald-Khanna sketch
  (``percentile_approx``), for tables too large to rank, with a rank error of
  about ``1/accuracy`` of n.

The exact fits never sort a whole column in one task: they count rows per
order-preserving bucket of the value, find the buckets that hold the wanted
ranks, and sort only those (see :mod:`cardsentry.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Sequence

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.ordering import order_key
from cardsentry.operators.ranking import values_at_ranks
from cardsentry.schema import AMOUNT

QUARTILES = (0.25, 0.5, 0.75)


def _decimal(x: float) -> Column:
    return F.lit(repr(float(x))).cast("decimal(20,10)")


def lower_quantiles(
    df: DataFrame, column: str, qs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact lower q-quantiles of ``column`` per group, as rows (group, q, n, value).

    The q-quantile is the value at ascending rank ceil(q * n), computed in
    decimal so that 0.01 * 300 is exactly 3.  Null values are ignored; NaN is
    ordered above +Infinity, as in Spark.  Groups with no values give no rows.
    """
    used = df.where(F.col(column).isNotNull())
    ranks = {
        repr(float(q)): (lambda n, q=q: F.greatest(F.ceil(_decimal(q) * n.cast("decimal(28,0)")), F.lit(1)).cast("bigint"))
        for q in qs
    }
    found = values_at_ranks(used, column, group_cols, order_key(column), ranks)
    return found.select(*group_cols, F.col("target").cast("double").alias("q"), "n", "value")


def interpolated_quantiles(
    df: DataFrame, column: str, qs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Quantiles by linear interpolation at position (n-1)*q of the sorted values, per group.

    Rows (group, q, n, value).  The two neighbouring ranks of each position
    are fetched with :func:`values_at_ranks` and blended.
    """
    used = df.where(F.col(column).isNotNull())

    def pos(q: float, n: Column) -> Column:
        return _decimal(q) * (n - F.lit(1)).cast("decimal(28,0)")

    ranks: dict = {}
    for q in qs:
        ranks[f"{float(q)!r}:lo"] = lambda n, q=q: F.floor(pos(q, n)).cast("bigint") + F.lit(1)
        ranks[f"{float(q)!r}:hi"] = lambda n, q=q: F.least(F.floor(pos(q, n)).cast("bigint") + F.lit(2), n)
    found = values_at_ranks(used, column, group_cols, order_key(column), ranks)
    parts = found.select(
        *group_cols,
        "n",
        F.split("target", ":")[0].cast("double").alias("q"),
        F.split("target", ":")[1].alias("_side"),
        "value",
    )
    both = parts.groupBy(*group_cols, "q", "n").agg(
        F.max(F.when(F.col("_side") == F.lit("lo"), F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == F.lit("hi"), F.col("value"))).alias("_vhi"),
    )
    p = F.col("q").cast("decimal(20,10)") * (F.col("n") - F.lit(1)).cast("decimal(28,0)")
    frac = (p - F.floor(p)).cast("double")
    value = F.when(frac == F.lit(0.0), F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return both.select(*group_cols, "q", "n", value.alias("value"))


def _stats_row(quantiles: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Pivots (group, q, n, value) rows into one row per group: n, q1, median, q3, iqr.

    Without groups the aggregation is global, so empty input still gives one
    row, with n = 0 and null statistics.
    """
    aggs = [
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"),
        F.max(F.when(F.col("q") == F.lit(0.25), F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == F.lit(0.5), F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == F.lit(0.75), F.col("value"))).alias("q3"),
    ]
    wide = quantiles.groupBy(*group_cols).agg(*aggs) if group_cols else quantiles.agg(*aggs)
    return wide.select(
        *group_cols,
        F.lit(column).alias("column_name"),
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )


def robust_stats(df: DataFrame, column: str = AMOUNT, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact robust-scaling fit: ``column_name, n, q1, median, q3, iqr`` per group.

    NaN values are left out (null ones too); +Infinity is a value above all
    others.  On empty input the global fit is one row with n = 0 and nulls.
    """
    used = df.where(F.col(column).isNotNull() & ~F.isnan(column))
    return _stats_row(lower_quantiles(used, column, QUARTILES, group_cols), column, group_cols)


def interpolated_stats(df: DataFrame, column: str = AMOUNT, group_cols: Sequence[str] = ()) -> DataFrame:
    """Interpolated robust-scaling fit over finite values, per group."""
    used = df.where(F.col(column).isNotNull() & ~F.isnan(column) & (F.abs(column) != F.lit(float("inf"))))
    return _stats_row(interpolated_quantiles(used, column, QUARTILES, group_cols), column, group_cols)


def approx_stats(
    df: DataFrame, column: str = AMOUNT, accuracy: int = 10000, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sketch-based robust-scaling fit: one pass, no sort, rank error about n/accuracy.

    ``n`` is exact.  NaN values are left out.
    """
    used = df.where(F.col(column).isNotNull() & ~F.isnan(column))
    qs = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    agg = (used.groupBy(*group_cols) if group_cols else used).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), qs.alias("_qs")
    )
    return agg.select(
        *group_cols,
        F.lit(column).alias("column_name"),
        "n",
        F.col("_qs")[0].alias("q1"),
        F.col("_qs")[1].alias("median"),
        F.col("_qs")[2].alias("q3"),
        (F.col("_qs")[2] - F.col("_qs")[0]).alias("iqr"),
    )


def scale_exact(value: Column, median: Column, iqr: Column) -> Column:
    """``(value - median) / iqr``, 0.0 when iqr is 0 (the production scaler's rule)."""
    return F.when(iqr == F.lit(0.0), F.lit(0.0)).otherwise((value - median) / iqr)


def scale_centre_only(value: Column, median: Column, iqr: Column) -> Column:
    """``(value - median) / iqr``, only centred when iqr is 0 (the selection scaler's rule)."""
    return F.when(iqr == F.lit(0.0), value - median).otherwise((value - median) / iqr)


@dataclass(frozen=True)
class ScalerFit:
    """A fitted robust scaler: the statistics needed to transform new rows."""

    column: str
    median: float | None
    iqr: float | None
    centre_only_on_zero_iqr: bool = False

    @classmethod
    def from_stats(cls, stats: DataFrame, centre_only_on_zero_iqr: bool = False) -> "ScalerFit":
        """Reads the one-row fit of :func:`robust_stats` (or a sibling) to the driver."""
        row = stats.select("column_name", "median", "iqr").first()
        if row is None:
            raise ValueError("the scaler fit has no row")
        return cls(row["column_name"], row["median"], row["iqr"], centre_only_on_zero_iqr)

    def expression(self, value: Column | None = None) -> Column:
        """The scaled value as a column expression with the statistics as literals."""
        v = F.col(self.column) if value is None else value
        if self.median is None or self.iqr is None:
            return F.lit(None).cast("double")
        rule = scale_centre_only if self.centre_only_on_zero_iqr else scale_exact
        return rule(v, F.lit(float(self.median)), F.lit(float(self.iqr)))

    def transform(self, df: DataFrame, out_col: str = "amount_scaled") -> DataFrame:
        """Adds ``out_col``; a projection, so it stays inside whole-stage codegen."""
        return df.withColumn(out_col, self.expression())
