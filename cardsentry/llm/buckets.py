"""Buckets whose members all have to meet, with large buckets split so that no task holds one whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(members: DataFrame, block: int) -> DataFrame:
    """Where the members of each bucket meet, for ``members`` of columns ``item``, ``key`` and any others.

    A bucket of up to ``block`` members meets once.  A larger one is dealt into
    parts of about that size; each part meets itself and every other part.
    Adds ``bucket`` (the meeting), ``part``, and ``across`` (two parts meet,
    and only members of different parts are still to be compared); members
    alone in their bucket are left out.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("_size")).where("_size > 1")
    parts = F.ceil(F.col("_size") / block).cast("int")
    dealt = members.join(sizes, "key").withColumn("_parts", parts).withColumn("part", F.pmod(F.xxhash64("item"), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    met = dealt.withColumn("_other", other).withColumn("bucket", F.xxhash64("key", F.least("part", "_other"), F.greatest("part", "_other")))
    return met.withColumn("across", F.col("part") != F.col("_other")).drop("_size", "_parts", "_other", "key")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket, from batches ordered by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if held and held[-1].column(0)[0].as_py() != key[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
