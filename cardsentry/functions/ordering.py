"""Order-preserving bucket keys for doubles.

Exact ranks, quantiles and running sums need a total order, and a plain window
over a whole group sends the group to one task.  These keys cut the value line
into many ordered slices so that work can be split by slice and stitched back
with per-slice offsets.  The key follows the float layout: the binary exponent
and the leading mantissa bits, so slices are narrow where values are dense on
a log scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXPONENT_SHIFT = 1100  # makes every finite exponent positive (smallest is -1074)
_TOP = 1 << 40  # above every finite key


def order_key(x: Column | str, mantissa_bits: int = 8) -> Column:
    """A ``bigint`` that never decreases as ``x`` increases.

    Zero (either sign) maps to 0, positive values above it, negatives below,
    +Infinity and NaN at the top (Spark orders NaN above every number) and
    -Infinity at the bottom.  Null stays null.  A rounding error in ``log2``
    at an exact power of two moves the mantissa part by one whole slice
    width, which lands on the same key as the exact result.
    """
    v = F.col(x) if isinstance(x, str) else x
    scale = 1 << mantissa_bits
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(scale)))
    magnitude = (e + F.lit(_EXPONENT_SHIFT)) * F.lit(scale) + m + F.lit(1)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.isnan(v), F.lit(_TOP + 2))
        .when(v == F.lit(float("inf")), F.lit(_TOP + 1))
        .when(v == F.lit(float("-inf")), F.lit(-_TOP - 1))
        .when(v == F.lit(0.0), F.lit(0))
        .when(v > F.lit(0.0), magnitude)
        .otherwise(-magnitude)
        .cast("bigint")
    )
