"""Cleaning rules, deduplication and data-quality counters.

The rules: a transaction needs an amount that is present and not negative and
a label that is 0 or 1.  NaN compares above every number in Spark, so NaN and
+Infinity amounts pass the amount rule; null and negative amounts (-Infinity
included) fail it.  Other columns may stay null here; feature assembly drops
those rows later and reports them.

All counters of one report come from a single conditional aggregation, so a
report is one scan and, where duplicates are counted, one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.columns import count_where, ratio
from cardsentry.schema import AMOUNT, LABEL, LINEAGE

VALID_LABELS = (0, 1)


def valid_amount(amount: str = AMOUNT) -> Column:
    """Amount present and ``>= 0`` (NaN and +Infinity included)."""
    return F.col(amount).isNotNull() & (F.col(amount) >= F.lit(0.0))


def valid_label(label: str = LABEL, labels: Sequence[int] = VALID_LABELS) -> Column:
    """Label present and one of ``labels``."""
    return F.col(label).isNotNull() & F.col(label).isin(*labels)


def is_valid(amount: str = AMOUNT, label: str = LABEL) -> Column:
    """Both cleaning rules hold."""
    return valid_amount(amount) & valid_label(label)


def filter_valid_amount(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """Rows whose amount passes the amount rule; repeated rows are kept."""
    return df.where(valid_amount(amount))


def filter_valid_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is 0 or 1; repeated rows are kept."""
    return df.where(valid_label(label))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct tuple of ``columns`` (default: all).

    Spark's grouping normalises floating keys, so null equals null, NaN equals
    NaN and -0.0 equals 0.0.  The plan is a partial and a final hash
    aggregate: copies are merged before the shuffle.
    """
    cols = list(columns or df.columns)
    return df.select(*cols).distinct()


def invalid_amount_count(amount: str = AMOUNT) -> Column:
    """Rows with a negative amount (-Infinity included; null and NaN are not)."""
    return count_where(F.col(amount) < F.lit(0.0))


def invalid_label_count(label: str = LABEL, labels: Sequence[int] = VALID_LABELS) -> Column:
    """Rows with a label that is present but not one of ``labels``."""
    return count_where(F.col(label).isNotNull() & ~F.col(label).isin(*labels))


def rule_violations(df: DataFrame, amount: str = AMOUNT, label: str = LABEL) -> DataFrame:
    """One row of counts per rule, broken values kept apart from missing ones."""
    return df.agg(
        invalid_amount_count(amount).alias("invalid_amount"),
        count_where(F.col(amount).isNull()).alias("null_amount"),
        count_where(F.isnan(F.col(amount))).alias("nan_amount"),
        invalid_label_count(label).alias("invalid_class"),
        count_where(F.col(label).isNull()).alias("null_class"),
    )


def duplicate_counts(df: DataFrame, lineage: str = LINEAGE) -> DataFrame:
    """Exact full-row copies and copies on the business columns (all but ``lineage``).

    Two aggregations: rows are first grouped by the full row (copies within a
    file collapse there, map-side), then the groups are grouped again by the
    business columns.  Each level counts its distinct tuples.
    """
    business = [c for c in df.columns if c != lineage]
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_business = full.groupBy(*business).agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_full")
    )
    return per_business.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum("_full"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_business_rows"),
    ).select(
        "input_rows",
        "distinct_rows",
        (F.col("input_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "distinct_business_rows",
        (F.col("input_rows") - F.col("distinct_business_rows")).alias("business_duplicate_rows"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null, NaN and infinite counts for every column, in one scan.

    Output: one row per column, in table order: ``column_name``, ``rows``,
    ``null_rows``, ``nan_rows``, ``infinite_rows``.  NaN and infinities are
    not null, and are always 0 for non-floating columns.
    """
    floating = (T.DoubleType, T.FloatType)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(count_where(c.isNull()).alias(f"_null_{i}"))
        if isinstance(field.dataType, floating):
            aggs.append(count_where(F.isnan(c)).alias(f"_nan_{i}"))
            aggs.append(count_where(F.abs(c) == F.lit(float("inf"))).alias(f"_inf_{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        is_float = isinstance(field.dataType, floating)
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"_null_{i}").alias("null_rows"),
                (F.col(f"_nan_{i}") if is_float else F.lit(0).cast("bigint")).alias("nan_rows"),
                (F.col(f"_inf_{i}") if is_float else F.lit(0).cast("bigint")).alias("infinite_rows"),
            )
        )
    return wide.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(F.array(*entries))).select(
        "column_name", "rows", "null_rows", "nan_rows", "infinite_rows"
    )


def quality_by_group(
    df: DataFrame,
    group: str = LINEAGE,
    amount: str = AMOUNT,
    label: str = LABEL,
) -> DataFrame:
    """Data-quality counters per value of ``group`` (by default per export file).

    Rows are judged within their group only.  The full rows are first counted
    per distinct tuple (one shuffle on the row hash; a hot group is spread
    across tasks because the key is the whole row), then the small per-tuple
    table is rolled up per group.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    valid = is_valid(amount, label)
    per_group = copies.groupBy(group).agg(
        F.sum("_copies").cast("bigint").alias("input_rows"),
        count_where(valid).alias("kept_rows"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col(amount) < F.lit(0.0), F.col("_copies"))), F.lit(0)).cast("bigint").alias("invalid_amount"),
        F.coalesce(F.sum(F.when(F.col(label).isNotNull() & ~F.col(label).isin(*VALID_LABELS), F.col("_copies"))), F.lit(0)).cast("bigint").alias("invalid_class"),
        F.coalesce(F.sum(F.when(F.col(amount).isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("null_amount"),
        F.coalesce(F.sum(F.when(F.col(label).isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("null_class"),
    )
    return per_group.select(
        group,
        "input_rows",
        "kept_rows",
        (F.col("input_rows") - F.col("_distinct")).alias("duplicate_rows"),
        "invalid_amount",
        "invalid_class",
        "null_amount",
        "null_class",
        (F.lit(100.0) * ratio(F.col("input_rows") - F.col("kept_rows"), F.col("input_rows"))).alias("pct_removed"),
    )


def business_groups(df: DataFrame, lineage: str = LINEAGE, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per distinct business tuple (all columns but ``lineage`` and ``ignore``) with its copy count.

    Validity depends on the business columns only, so every cleaning counter
    and the silver row count can be read off this table: one shuffle serves a
    whole report.
    """
    business = [c for c in df.columns if c != lineage and c not in ignore]
    return df.groupBy(*business).agg(F.count(F.lit(1)).alias("_copies"))


def quality_summary(df: DataFrame, lineage: str = LINEAGE, amount: str = AMOUNT, label: str = LABEL,
                    ignore: Sequence[str] = ()) -> DataFrame:
    """The one-row data-quality report of a cleaning run.

    input_rows, kept_rows (silver rows), duplicate_rows (input minus distinct
    business tuples, before filtering), invalid_amount, invalid_class,
    null_amount, null_class, removed_rows and pct_removed (null on empty
    input).  The counters overlap and need not add up.
    """
    g = business_groups(df, lineage, ignore)
    copies = F.col("_copies")

    def rows_where(pred: Column) -> Column:
        return F.coalesce(F.sum(F.when(pred, copies)), F.lit(0)).cast("bigint")

    agg = g.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("input_rows"),
        count_where(is_valid(amount, label)).alias("kept_rows"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
        rows_where(F.col(amount) < F.lit(0.0)).alias("invalid_amount"),
        rows_where(F.col(label).isNotNull() & ~F.col(label).isin(*VALID_LABELS)).alias("invalid_class"),
        rows_where(F.col(amount).isNull()).alias("null_amount"),
        rows_where(F.col(label).isNull()).alias("null_class"),
    )
    removed = F.col("input_rows") - F.col("kept_rows")
    return agg.select(
        "input_rows",
        "kept_rows",
        (F.col("input_rows") - F.col("_distinct")).alias("duplicate_rows"),
        "invalid_amount",
        "invalid_class",
        "null_amount",
        "null_class",
        removed.alias("removed_rows"),
        (F.lit(100.0) * ratio(removed, F.col("input_rows"))).alias("pct_removed"),
    )


def stage_counts(df: DataFrame, features: Sequence[str], lineage: str = LINEAGE,
                 amount: str = AMOUNT, label: str = LABEL) -> DataFrame:
    """Rows at each stage: raw, valid (repeats included), silver, assembled.

    One shuffle: all four counts come from the per-business-tuple table.
    """
    from cardsentry.functions.columns import any_missing

    g = business_groups(df, lineage)
    valid = is_valid(amount, label)
    copies = F.col("_copies")
    agg = g.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("raw"),
        F.coalesce(F.sum(F.when(valid, copies)), F.lit(0)).cast("bigint").alias("valid"),
        count_where(valid).alias("silver"),
        count_where(valid & ~any_missing(features)).alias("assembled"),
    )
    stages = [
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in ("raw", "valid", "silver", "assembled")
    ]
    return agg.select(F.inline(F.array(*stages)))
