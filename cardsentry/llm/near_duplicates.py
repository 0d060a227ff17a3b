"""Near-duplicate documents: an exact Jaccard join of word shingle sets inside min-hash buckets.

Equal sets are joined first and go on as one.  Each remaining set goes to one
bucket per hash function, by its least hash; two sets of similarity s share a
bucket with probability 1 - (1 - s)^FUNCTIONS, at a similarity of 0.8 all but
one pair in ten million.  Inside a bucket the join is exact.  It keeps index
lists ordered by set size, skips the blocks of each list whose sets are too small or too
large, and derives a set's overlaps from those of the set before it when the
two are alike, touching only the shingles in which they differ.  A bucket reports
a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.buckets import meetings, runs
from cardsentry.llm.components import broadcast_if_small, components
from cardsentry.llm.text_batches import map_text, mix, shingle_sets
from cardsentry.session import materialize, table_path

WIDTH = 5
FUNCTIONS = 10
#: Sets joined at once; a larger bucket is split, and every two of its parts meet.
BLOCK = 1000
_SEEDS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def describe_sets(rows: DataFrame) -> DataFrame:
    """Per row of ``id``, ``text``: size of the shingle set, a 128-bit checksum of it, and its least hashes."""

    def work(batch: pa.RecordBatch):
        h, at = shingle_sets(batch.column(1), WIDTH)
        held = np.flatnonzero(np.diff(at))
        first, second, least = np.zeros(len(at) - 1, np.uint64), np.zeros(len(at) - 1, np.uint64), np.zeros((len(held), FUNCTIONS), np.uint64)
        if len(held):
            first[held], second[held] = np.add.reduceat(h, at[held]), np.add.reduceat(mix(h ^ _SEEDS[0]), at[held])
            for i, seed in enumerate(_SEEDS):
                least[:, i] = np.minimum.reduceat((h ^ seed) * np.uint64(0xD6E8FEB86659FD93), at[held])
        offsets = np.zeros(len(at), np.int32)
        offsets[held + 1] = FUNCTIONS
        keys = pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(least.ravel().view(np.int64)))
        yield {"id": batch.column(0), "n": np.diff(at), "s1": first.view(np.int64), "s2": second.view(np.int64), "keys": keys}

    return map_text(rows, work, "id long, n long, s1 long, s2 long, keys array<long>")


def forest(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of set indices that connect exactly the sets linked by a similarity of at least ``percent``.

    ``parts``: only pairs from different parts are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order], np.int64)
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), size)
    shared = np.bincount(flat, minlength=len(tokens)) > 1
    flat, owner = flat[shared[flat]], owner[shared[flat]]  # a shingle of one set alone links nothing
    by_token = np.argsort(flat, kind="stable")
    lists, start = owner[by_token], np.searchsorted(flat[by_token], np.arange(len(tokens) + 1))
    mine = np.searchsorted(owner, np.arange(len(order) + 1))

    def count(of: np.ndarray, low: int) -> np.ndarray:
        """How many of the given shingles each set from ``low`` on holds; lists are entered behind smaller sets."""
        if not len(of):
            return np.zeros(len(order), np.int64)
        spans = [lists[start[t] : start[t + 1]] for t in of.tolist()]
        found = np.concatenate(spans)
        return np.bincount(found[found >= low], minlength=len(order))

    label, out = np.arange(len(order)), []
    before, overlap, known_from = np.zeros(0, np.int64), np.zeros(len(order), np.int64), 0
    for i in range(len(order)):
        own = flat[mine[i] : mine[i + 1]]
        low = int(np.searchsorted(size, -(-size[i] * percent // 100)))  # smaller sets cannot reach the similarity
        if low >= i and len(order) > 1 and not len(own):
            continue
        new, gone = np.setdiff1d(own, before, True), np.setdiff1d(before, own, True)
        if len(new) + len(gone) < len(own):
            overlap = overlap + count(new, known_from) - count(gone, known_from)
        else:
            overlap, known_from = count(own, low), low
        before = own
        both = overlap[low:i]
        near = np.flatnonzero(100 * both >= percent * (size[low:i] + size[i] - both)) + low
        if parts is not None:
            near = near[parts[order[near]] != parts[order[i]]]
        for other in np.unique(label[near]):
            if other != label[i]:
                out.append((int(order[i]), int(order[near[label[near] == other][0]])))
                label[label == other] = label[i]
    return out


def similar_sets(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups texts whose sets of five-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns per row the id column, ``n_shingles`` and ``component_id``, the
    least id that links lead to.  Words are compared in lower case (A-Z only).
    A text of fewer than five words has one shingle, all its words; a text
    without words (or null) has none and is alone.  Rows with equal ids are one
    node; a null id stays null and alone.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = materialize(describe_sets(rows))
    with_words = described.where("n > 0 and id is not null")
    same = with_words.groupBy("n", "s1", "s2").agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
    distinct = materialize(same)
    members = distinct.select(F.col("first").alias("item"), F.posexplode("keys").alias("f", "k")).select("item", F.struct("f", "k").alias("key"))
    placed = meetings(members, BLOCK)
    placed = placed.groupBy("item").agg(F.collect_list(F.struct("bucket", "part", "across")).alias("places"))  # FUNCTIONS places, times the parts
    texts = rows.join(placed, F.col("id") == F.col("item")).select("id", F.explode("places").alias("place"), "text").select("place.*", "id", "text")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches):
            sets, ids = [], bucket.column("id").to_pylist()
            for text in bucket.column("text").chunks:
                h, at = shingle_sets(text, WIDTH)
                sets += [h[a:b] for a, b in zip(at, at[1:])]
            parts = bucket.column("part").to_numpy() if bucket.column("across")[0].as_py() else None
            found = forest(sets, percent, parts)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found]), pa.array([ids[j] for _, j in found])], names=["a", "b"])

    found = texts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, "a long, b long")
    copies = with_words.join(distinct.select("n", "s1", "s2", "first"), ["n", "s1", "s2"]).where("id <> first").select("id", "first")
    groups = components(found.union(copies))
    return described.join(groups, "id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a shingle similarity of 0.8."""
    return similar_sets(spark.read.parquet(table_path(data_dir, "documents")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row with the least id stays.

    Rows are told apart by id and text, so repeated and null ids are no
    obstacle; a null id counts as the largest.  Rows without words all stay.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_sets(rows, id_column="_row").where("n_shingles > 0").groupBy("_row").agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    named = materialize(groups.join(rows.select("_row", "doc_id").distinct(), "_row"))
    first = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    first = materialize(first)
    kept = rows.join(named.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    again = materialize(named.where("copies > 1").join(first, "_row", "left_semi").select("_row"))
    if not again.isEmpty():
        again = broadcast_if_small(again)
        kept = kept.join(again, "_row", "left_anti").unionByName(kept.join(again, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(docs.columns)
