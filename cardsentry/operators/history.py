"""What was known about a merchant account just before each transaction.

A window over an account's whole past would send a busy account to one task.
Accounts are therefore cut into slices of time: totals of whole slices come
from a small table, and only the ends of the look-back are added up row by
row.  Each row serves twice, in its own slice and, moved by the length of the
look-back, in the slice whose rows begin to forget it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.ranking import _null_safe_join
from cardsentry.schema import AMOUNT, MERCHANT, TIME

DAY = 86_400
SLICES = 24


def account_history(rows: DataFrame, look_back: int = DAY, slices: int = SLICES, account: str = MERCHANT, time: str = TIME, amount: str = AMOUNT) -> DataFrame:
    """``rows`` with the account's ``prior_rows``, ``prior_amount`` and ``since_last`` at each row's time.

    ``prior_rows`` counts the account's rows from ``look_back`` seconds before
    the row up to, but not at, its own time; ``prior_amount`` adds up their
    finite amounts (0.0 if there are none).  ``since_last`` is the time since
    the account's last earlier row, however long ago, null for its first.  Rows
    at the same time do not see each other.  Times must be finite; rows without
    an account share one history.  A look-back is cut into ``slices``.
    """
    width = look_back / slices
    finite = F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), F.col(amount))
    moments = rows.groupBy(F.col(account).alias("account"), F.col(time).alias("time")).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("total"))
    moments = moments.withColumn("slice", F.floor(F.col("time") / width))
    by_slice = Window.partitionBy("account").orderBy("slice")
    whole = by_slice.rangeBetween(1 - slices, -1)
    carried = moments.groupBy("account", "slice").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("time").alias("last")).select(
        "account", "slice", F.sum("n").over(whole).alias("whole_n"), F.sum("total").over(whole).alias("whole_total"),
        F.max("last").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("whole_last"))
    own = moments.withColumn("moved", F.lit(False))
    moved = own.withColumns({"time": F.col("time") + look_back, "slice": F.col("slice") + slices, "moved": F.lit(True)})
    # A row moved onto another's time is still within that one's look-back, so it sorts behind it.
    order = Window.partitionBy("account", "slice").orderBy("time", "moved")
    before, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    is_own = ~F.col("moved")
    ends = own.union(moved).select(
        "account", "slice", "time", "moved",
        *[F.coalesce(F.sum(F.when(is_own, F.col(c))).over(before), F.lit(0)).alias(f"new_{c}") for c in ("n", "total")],
        *[F.coalesce(F.sum(F.when(F.col("moved"), F.col(c))).over(behind), F.lit(0)).alias(f"old_{c}") for c in ("n", "total")],
        F.max(F.when(is_own, F.col("time"))).over(before).alias("last")).where(is_own)
    known = _null_safe_join(ends, carried, ["account", "slice"]).select(
        F.col("account").alias(account), F.col("time").alias(time),
        (F.col("new_n") + F.col("old_n") + F.coalesce("whole_n", F.lit(0))).alias("prior_rows"),
        (F.col("new_total") + F.col("old_total") + F.coalesce("whole_total", F.lit(0.0))).alias("prior_amount"),
        (F.col("time") - F.coalesce("last", "whole_last")).alias("since_last"))
    return _null_safe_join(rows, known, [account, time])
