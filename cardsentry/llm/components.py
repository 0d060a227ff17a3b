"""Connected components of a graph of links, found by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import materialize

#: Rows that may be broadcast: some tens of megabytes of ids.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table of ids for broadcast if it has at most ``limit`` rows; a larger one is joined by shuffle."""
    return F.broadcast(stored) if stored.limit(limit + 1).count() <= limit else stored


def _to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the least node next to it: the larger ones, or the smaller ones and itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if larger_only:
        return pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``id`` and ``least``; the least itself is included.

    ``links`` has two columns of comparable ids, in any order and with
    repetitions.  Alternates the large-star and small-star steps, which end in
    a number of rounds that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, True).where("a <> b").distinct()
        edges = materialize(_to_least(large, False).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("least")).union(edges.select("b", "b").distinct())
