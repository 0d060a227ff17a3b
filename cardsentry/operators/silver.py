"""Silver rows: valid transactions, one row per business tuple.

A transaction re-sent in a later export file repeats every column but the
file name, so silver deduplicates on the business columns and keeps the copy
from the smallest file name (the earliest file).

Plan: ``min`` over a string would force a sort-based aggregate on all 33 key
columns, so each file name is first replaced by its position in the sorted
list of file names (a small table: one row per file), the hash aggregate takes
the minimum position, and the position is mapped back to its name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.quality import VALID_LABELS, is_valid
from cardsentry.schema import AMOUNT, LABEL, LINEAGE


def keep_first_copy(
    df: DataFrame, lineage: str = LINEAGE, ignore: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct tuple of the columns other than ``lineage`` and ``ignore``.

    Keeps the smallest ``lineage`` value among the copies.  Columns in
    ``ignore`` (audit stamps) are dropped from the result.  Null equals null,
    NaN equals NaN and -0.0 equals 0.0.
    """
    business = [c for c in df.columns if c != lineage and c not in ignore]
    # The hash in front makes the aggregate's sort compare one long instead of every column.
    first = df.groupBy(F.xxhash64(*business).alias("_hash"), *business).agg(F.min(lineage).alias(lineage))
    return first.select(*[c for c in df.columns if c not in ignore])


def silver_rows(
    raw: DataFrame,
    amount: str = AMOUNT,
    label: str = LABEL,
    lineage: str = LINEAGE,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Valid rows of ``raw``, reduced to the first copy of each business tuple."""
    return keep_first_copy(raw.where(is_valid(amount, label)), lineage, ignore)


#: Copies of one row written at once, so that a row repeated very often needs no long list.
COPIES_AT_ONCE = 10_000


def rejected_rows(raw: DataFrame, amount: str = AMOUNT, label: str = LABEL, lineage: str = LINEAGE) -> DataFrame:
    """Every row of ``raw`` that :func:`silver_rows` leaves out, as often as it occurs, with its ``reasons``.

    A row that breaks a rule lists all rules it breaks: ``null_amount``,
    ``invalid_amount``, ``null_class``, ``invalid_class``.  Of valid rows equal
    on all columns but the file, every copy but silver's is a ``duplicate``.
    """
    y, x = F.col(label), F.col(amount)
    rules = [("null_amount", x.isNull()), ("invalid_amount", x < F.lit(0.0)), ("null_class", y.isNull()), ("invalid_class", ~y.isin(*VALID_LABELS))]
    broken = F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]), lambda r: r.isNotNull())
    invalid = raw.where(~is_valid(amount, label)).withColumn("reasons", broken)
    business = [c for c in raw.columns if c != lineage]
    # Counted per file first, so a row repeated very often is one row per file before it is compared with its copies.
    per_file = raw.where(is_valid(amount, label)).groupBy(F.xxhash64(*business).alias("_hash"), *raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    files = per_file.groupBy("_hash", *business).agg(F.array_sort(F.collect_list(F.struct(F.col(lineage).alias("file"), F.col("_n").alias("n")))).alias("_files"))
    spare = F.transform("_files", lambda f, i: F.struct(f["file"].alias("file"), (f["n"] - F.when(i == 0, 1).otherwise(0)).alias("n")))
    spare = files.select(*business, F.explode(F.filter(spare, lambda f: f["n"] > 0)).alias("_f"))
    steps = spare.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_f.n") - 1, F.lit(COPIES_AT_ONCE))))
    copies = steps.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_f.n") - F.col("_from"), F.lit(COPIES_AT_ONCE)))))
    duplicates = copies.withColumn(lineage, F.col("_f.file")).withColumn("reasons", F.array(F.lit("duplicate")))
    return invalid.unionByName(duplicates.select(*raw.columns, "reasons"))
