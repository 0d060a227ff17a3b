"""Exact ranks, quantiles and running counts without one task per group.

A window partitioned by a class label or a model name sends every row of that
group to one task; with a rare positive class the negative group is nearly the
whole table.  These operators split each group into ordered buckets (the
leading bits of a seeded draw, or an order-preserving key of a double), count
rows per bucket, turn the counts into per-bucket offsets with a window over
the small count table, and rank only within a bucket.  The result equals the
plain window's, but the largest task holds one bucket, not one group.

Joins to the count table use null-safe equality, so a null group key (such as
the fold of holdout scores) is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left copy of each key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a join needs at least one key")
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def bucket_offsets(df: DataFrame, group_cols: Sequence[str], bucket: str = _B) -> DataFrame:
    """Per (group, bucket): rows, rows in earlier buckets, and rows in the group.

    The input is counted with a partial aggregation; the window then runs over
    the count table, whose size is bounded by groups times buckets.
    """
    counts = df.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    return counts.select(
        *group_cols,
        bucket,
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_group_rows"),
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: Column,
    rank_col: str = "rank",
    size_col: str = "group_rows",
) -> DataFrame:
    """Adds the 1-based ``row_number`` of each row within its group, in ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` within a group.  Also
    adds ``size_col``, the group's row count.
    """
    group_cols = list(group_cols)
    d = df.withColumn(_B, bucket)
    offsets = bucket_offsets(d, group_cols).drop("_n")
    local = d.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, _B).orderBy(*order_cols))
    )
    out = _null_safe_join(local, offsets, [*group_cols, _B])
    return out.withColumn(rank_col, F.col("_offset") + F.col("_local")).withColumnRenamed(
        "_group_rows", size_col
    ).drop(_B, "_offset", "_local")


RankFn = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    ranks: dict[str, RankFn],
) -> DataFrame:
    """Values at chosen 1-based ascending ranks, per group.

    ``ranks`` maps a label to a function of the group's row count giving the
    wanted rank (for example ``ceil(0.25 * n)``).  The bucket table carries
    each group's size, so the wanted ranks are placed into buckets without a
    join; only rows in those buckets are read again, and they are counted per
    distinct value before the sort.  Returns ``group_cols``,
    ``target`` (the label), ``n`` and ``value``; a group with no rows has no
    output.
    """
    group_cols = list(group_cols)
    d = df.withColumn(_B, bucket).select(*group_cols, F.col(value_col).alias("_v"), _B)
    offsets = bucket_offsets(d, group_cols)
    n = F.col("_group_rows")
    wanted = F.array(*[F.struct(F.lit(label).alias("target"), fn(n).alias("k")) for label, fn in ranks.items()])
    placed = (
        offsets.select(*group_cols, _B, "_n", "_offset", "_group_rows", F.explode(wanted).alias("_t"))
        .select(*group_cols, _B, "_n", "_offset", "_group_rows", "_t.target", "_t.k")
        .where((F.col("k") > F.col("_offset")) & (F.col("k") <= F.col("_offset") + F.col("_n")))
        .select(*group_cols, _B, "target", "_group_rows", (F.col("k") - F.col("_offset")).alias("_local"))
    )
    rows = _null_safe_join(d, placed.select(*group_cols, _B).distinct(), [*group_cols, _B], "left_semi")
    # Rows of the wanted buckets collapse to one row per distinct value first, so
    # a value that holds a large share of all rows is one row here, not a hot task.
    values = rows.groupBy(*group_cols, _B, "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group_cols, _B).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.withColumn("_cum", F.sum("_c").over(upto))
    hit = _null_safe_join(placed, cum, [*group_cols, _B]).where(
        (F.col("_local") > F.col("_cum") - F.col("_c")) & (F.col("_local") <= F.col("_cum"))
    )
    return hit.select(*group_cols, "target", F.col("_group_rows").alias("n"), F.col("_v").alias("value"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    bucket: Column,
    descending: bool = True,
) -> DataFrame:
    """Running totals of ``sum_cols`` over values at or beyond each row's value.

    ``df`` holds one row per (group, distinct value).  With ``descending``
    (the default, for score thresholds) each row gets, per column ``c``, the
    sum ``cum_c`` of ``c`` over rows of its group whose value is greater than
    or equal to its own; otherwise over values less than or equal to it.
    ``bucket`` must never decrease as the value increases.
    """
    group_cols = list(group_cols)
    sign = -1 if descending else 1
    d = df.withColumn(_B, bucket * F.lit(sign))
    per_bucket = d.groupBy(*group_cols, _B).agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group_cols,
        _B,
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    within = Window.partitionBy(*group_cols, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.select("*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in sum_cols])
    out = _null_safe_join(local, offsets, [*group_cols, _B])
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in sum_cols]
    )
