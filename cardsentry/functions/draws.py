"""Seeded, partition-independent random draws.

A draw is a function of (salt, seed, key) only, so it gives every row the same
value whatever the partitioning, row order or cluster size, and two operators
with different salts draw independently.  The value is the first 60 bits of
the MD5 digest of ``"<salt>:<seed>:<key>"``, a non-negative ``bigint``; MD5 is
used because it is a stock function of Spark and of other SQL engines, so the
same membership can be recomputed elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 60
DRAW_RANGE = 1 << DRAW_BITS


def seeded_draw(key: Column | str, seed: int, salt: str) -> Column:
    """Uniform integer in [0, 2**60) drawn from the key, seed and salt."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, DRAW_BITS // 4), 16, 10).cast("bigint")


def draw_below(key: Column | str, seed: int, salt: str, fraction: float) -> Column:
    """True for about ``fraction`` of keys, independently per key."""
    return seeded_draw(key, seed, salt) < F.lit(int(fraction * DRAW_RANGE))


def draw_bucket(draw: Column, bits: int) -> Column:
    """Leading ``bits`` bits of a draw: an order-preserving bucket of it."""
    return F.shiftright(draw, DRAW_BITS - bits)
