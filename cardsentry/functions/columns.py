"""Small column expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, 0.0 when the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def harmonic_mean_or_zero(a: Column, b: Column) -> Column:
    """``2ab / (a + b)``, 0.0 when ``a + b`` is 0 (the F1 of precision and recall)."""
    return ratio_or_zero(F.lit(2.0) * a * b, a + b)


def is_missing(c: Column | str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def any_missing(columns: Iterable[str]) -> Column:
    """True when any of the columns is null or NaN."""
    cols = list(columns)
    out = F.lit(False)
    for c in cols:
        out = out | is_missing(c)
    return out


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true, as a ``bigint`` (0 on no rows)."""
    return F.coalesce(F.count_if(predicate), F.lit(0)).cast("bigint")
