"""Reproducible random and stratified splits, subsamples and folds.

Every draw is :func:`cardsentry.functions.draws.seeded_draw` of the row key,
the seed and an operator-specific salt, so membership depends only on the key
and seed (never on partitioning, order or cluster size) and the operators draw
independently of each other.

Stratified operators rank rows within their class by (draw, key) and cut at
exact class quotas.  The rank is computed by
:func:`cardsentry.operators.ranking.rank_within` over buckets of the draw's
leading bits, so the large negative class is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.draws import draw_below, draw_bucket, seeded_draw
from cardsentry.operators.ranking import rank_within
from cardsentry.schema import DEFAULT_SEED, KEY, LABEL

RANDOM_SPLIT_SALT = "random_split"
HOLDOUT_SALT = "holdout"
SUBSAMPLE_SALT = "subsample"
FOLD_SALT = "fold"

# Leading draw bits used as rank buckets: 65,536 buckets per class.
DEFAULT_BUCKET_BITS = 16


def random_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    split_col: str = "split",
) -> DataFrame:
    """Adds ``split`` = 'test' for about ``test_fraction`` of keys, else 'train'.

    A projection: no shuffle, and each row is decided on its own.
    """
    return df.withColumn(
        split_col,
        F.when(draw_below(key, seed, RANDOM_SPLIT_SALT, test_fraction), F.lit("test")).otherwise(F.lit("train")),
    )


def class_rank(
    df: DataFrame,
    salt: str,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    label: str = LABEL,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Adds ``_rank`` (1-based, by seeded draw then key, within class) and ``_class_rows``."""
    d = df.withColumn("_draw", seeded_draw(key, seed, salt))
    ranked = rank_within(
        d,
        [label],
        [F.col("_draw"), F.col(key)],
        draw_bucket(F.col("_draw"), bucket_bits),
        rank_col="_rank",
        size_col="_class_rows",
    )
    return ranked.drop("_draw")


def quota(fraction: float, rows_col: str) -> F.Column:
    """floor(fraction * n + 0.5) in exact decimal arithmetic."""
    n = F.col(rows_col).cast("decimal(28,0)")
    return F.floor(F.lit(str(fraction)).cast("decimal(20,10)") * n + F.lit(0.5)).cast("bigint")


def stratified_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    label: str = LABEL,
    split_col: str = "split",
    salt: str = HOLDOUT_SALT,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Adds ``split``: exactly floor(test_fraction * n_c + 0.5) rows of each class are 'test'."""
    ranked = class_rank(df, salt, seed, key, label, bucket_bits)
    is_test = F.col("_rank") <= quota(test_fraction, "_class_rows")
    return ranked.withColumn(
        split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank", "_class_rows")


def stratified_sample(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    label: str = LABEL,
    salt: str = SUBSAMPLE_SALT,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Exactly floor(fraction * m_c + 0.5) rows of each class, chosen by seeded draw."""
    ranked = class_rank(df, salt, seed, key, label, bucket_bits)
    return ranked.where(F.col("_rank") <= quota(fraction, "_class_rows")).drop("_rank", "_class_rows")


def stratified_folds(
    df: DataFrame,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    label: str = LABEL,
    fold_col: str = "fold",
    salt: str = FOLD_SALT,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Adds ``fold`` in 0..k-1; fold i holds ceil((n_c - i) / k) rows of class c."""
    ranked = class_rank(df, salt, seed, key, label, bucket_bits)
    return ranked.withColumn(
        fold_col, ((F.col("_rank") - F.lit(1)) % F.lit(k)).cast("int")
    ).drop("_rank", "_class_rows")


def split_class_counts(split_df: DataFrame, split_col: str = "split", label: str = LABEL) -> DataFrame:
    """Rows per (split, class) present."""
    return split_df.groupBy(split_col, label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
