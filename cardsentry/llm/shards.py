"""Splitting a corpus into shards of near equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by one of their id, so equal texts are
neighbours and a group of copies larger than a shard can still be split.  The
splitters between shards are found by counting: bytes are summed below evenly
spaced candidate boundaries, and only the ranges that hold a splitter are
counted again, on a finer grid, until every shard's size is within tolerance.
Then the rows move once.  Only counts per range reach the driver: at most
``shards`` times ``_GRID`` rows a round, whatever the data.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize, table_path

#: Candidate boundaries per refined range, as a power of two; keys have 96 bits in two columns of 48.
_STEP = 12
_GRID = 1 << _STEP
_KEY_BITS = 48
#: Parts in which each shard's rows are numbered at the same time.
_PARTS = 16


def _key(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - _KEY_BITS)


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Boundaries between shards as (text key, id key): a row belongs right of every boundary up to its keys.

    ``rows`` has ``key``, ``key2`` and ``size``.  Each boundary has the wanted
    number of bytes below it, give or take ``tolerance`` of a mean shard.
    """
    full = 1 << (2 * _KEY_BITS)
    ranges = {(0, full): 0}  # bytes below the range, by its first key and length
    total, found = None, {}
    while ranges:
        counted = _count_below(rows, list(ranges), total is None)
        if total is None:
            total = sum(n for *_, n in counted)
            goals = {i: total * i / shards for i in range(1, shards)}
        cells: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for start, length, cell, n in counted:
            cells.setdefault((start, length), []).append((cell, n))
        following: dict[tuple[int, int], int] = {}
        for (start, length), below in ranges.items():
            step, inside = length >> _STEP, sorted(cells.get((start, length), []))
            end = below + sum(n for _, n in inside)
            wanted = sorted((g, i) for i, g in goals.items() if i not in found and below <= g <= end)
            at = below
            for cell, n in inside:
                while wanted and wanted[0][0] <= at + n:
                    goal, i = wanted.pop(0)
                    near, bound = min((goal - at, start + cell * step), (at + n - goal, start + (cell + 1) * step))
                    if near <= tolerance * total / shards or step == 1:
                        found[i] = bound
                    else:
                        following[start + cell * step, step] = at
                at += n
            for _, i in wanted:
                found[i] = start + length
        ranges = following
    mask = (1 << _KEY_BITS) - 1
    return [(found[i] >> _KEY_BITS, found[i] & mask) for i in sorted(found)]


def _count_below(rows: DataFrame, ranges: list[tuple[int, int]], everything: bool) -> list[tuple[int, int, int, int]]:
    """Exact bytes in each cell of the given ranges: start, length, cell, bytes."""
    length = ranges[0][1]  # all ranges of a round are equally long
    bits = length.bit_length() - 1 - _STEP
    high = bits >= _KEY_BITS  # the first column alone tells the cell, or the second within one value of the first
    key = F.shiftright("key", bits - _KEY_BITS) if high else F.shiftright("key2", bits)
    if not everything:
        starts = [start for start, _ in ranges]
        if high:
            rows = rows.where(F.shiftright("key", bits - _KEY_BITS + _STEP).isin([s >> (bits + _STEP) for s in starts]))
        else:
            rows = rows.where(F.col("key").isin([s >> _KEY_BITS for s in starts]))
    group = [key.alias("cell")] if high else ["key", key.alias("cell")]
    counted = rows.groupBy(*group).agg(F.sum("size").alias("n")).collect()
    out = []
    for r in counted:
        position = r["cell"] << bits if high else (r["key"] << _KEY_BITS) | (r["cell"] << bits)
        start = position & ~(length - 1)
        if everything or start in {s for s, _ in ranges}:
            out.append((start, length, (position - start) >> bits, int(r["n"])))
    return out


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.01, overhead: int = 16,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Gives every row a shard of near equal bytes and a slot in it, numbered from 0 without gaps.

    A row's size is its text's UTF-8 bytes (a null text has none) plus
    ``overhead``.  Returns the id column, ``size``, ``text_crc32``, ``shard``
    and ``slot``.  Equal texts share a shard unless a boundary must pass
    through them.  Rows that repeat another row's id and text are one key and
    stay together.  With fewer rows than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_column).alias("_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _key(text).alias("key"), _key(F.col(id_column)).alias("key2")))
    splitters = find_splitters(rows, shards, tolerance)
    keys = F.struct("key", "key2")
    bounds = F.array(*[F.struct(F.lit(a).cast("long").alias("key"), F.lit(b).cast("long").alias("key2")) for a, b in splitters])
    shard = F.size(F.filter(bounds, lambda b: b <= keys)) if splitters else F.lit(0)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("_part", F.pmod(F.hash("_id", "text_crc32"), F.lit(_PARTS)))
    parts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))  # shards x _PARTS rows at most
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("shard", "_part").orderBy("key", "key2", "_id")
    return placed.withColumn("_slot", F.row_number().over(order) - 1).join(F.broadcast(parts), ["shard", "_part"]).select(
        F.col("_id").alias(id_column), "size", "text_crc32", "shard", (F.col("_before") + F.col("_slot")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts all documents into 40 shards of near equal bytes, for readers that each take one shard."""
    placed = assign_shards(spark.read.parquet(table_path(data_dir, "documents")), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
