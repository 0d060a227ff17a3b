"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

Each tree splits its vectors at the median distance from a vantage point.  A
search skips the half that the triangle inequality rules out.  A ``factor``
below one rules out more (faster, approximate); at one the search is exact.
The index is stored, one row per tree; queries run against it in blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize, table_path

SHARD_ROWS = 8192
QUERY_BLOCK = 512
_LEAF = 256


class VantageTree:
    """A tree over rows of a matrix: nodes hold a vantage point, its median distance and two halves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        point, rest = rows[0], rows[1:]
        d = distances(self.vectors[point : point + 1], self.vectors[rest])[0]
        order = np.argsort(d, kind="stable")
        half = len(order) // 2
        inner, outer = rest[order[:half]], rest[order[half:]]
        return point, d[order[half - 1]], d[order[half]], self._build(inner), self._build(outer)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's ``k`` nearest rows with another id; infinite distance where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def offer(active: np.ndarray, rows: np.ndarray, d: np.ndarray) -> None:
            ids = np.broadcast_to(self.ids[rows], d.shape)
            d = np.where(ids == query_ids[active][:, None], np.inf, d)
            ids = np.where(np.isinf(d), np.iinfo(np.int64).max, ids)
            d, ids = np.concatenate([best[active], d], axis=1), np.concatenate([found[active], ids], axis=1)
            order = np.lexsort((ids, d), axis=1)[:, :k]
            best[active], found[active] = np.take_along_axis(d, order, 1), np.take_along_axis(ids, order, 1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                if len(node):
                    offer(active, node, distances(queries[active], self.vectors[node]))
                return
            point, inside, outside, inner, outer = node
            d = distances(queries[active], self.vectors[point : point + 1])
            offer(active, np.array([point]), d)
            d = d[:, 0]
            near = d <= (inside + outside) / 2
            visit(inner, active[near])
            visit(outer, active[~near])
            reach = best[active, -1] * factor * (1 + 1e-9)  # a little more than exact, so that rounding skips no tie
            visit(inner, active[~near & (d - inside <= reach)])
            visit(outer, active[near & (outside - d <= reach)])

        visit(self.root, np.arange(len(queries)))
        return best, found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``, summed in double precision."""
    out = np.empty((len(a), len(b)))
    step = max(1, (1 << 21) // max(1, b.size))
    for i in range(0, len(a), step):
        difference = a[i : i + step, None, :] - b[None, :, :]
        out[i : i + step] = np.sqrt(np.einsum("ijk,ijk->ij", difference, difference))
    return out


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a vector that is not empty, not all zero, and holds only finite numbers, as doubles."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def build_index(rows: DataFrame) -> DataFrame:
    """One tree per shard of about SHARD_ROWS vectors of equal length: ``dim``, ``shard``, ``tree``."""
    shards = max(1, -(-rows.count() // SHARD_ROWS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        tree = VantageTree(group["id"].to_numpy(), _matrix(group["vector"]))
        return pd.DataFrame({"dim": [group["dim"].iloc[0]], "shard": [group["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    keyed = rows.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    return keyed.groupBy("dim", "shard").applyInPandas(build, "dim int, shard int, tree binary")


def search(index: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, nearest first, ties to the smaller id.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``.  Rows with
    the query's own id are no candidates.  A query only meets vectors of its
    own length.  Queries are copied to every tree in blocks of QUERY_BLOCK, while
    each tree moves once, to the task of its shard; it answers with ``k`` rows
    per query, and these are merged.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def bundle(group: pd.DataFrame) -> pd.DataFrame:
        data = pickle.dumps((group["id"].to_numpy(), _matrix(group["vector"])))
        return pd.DataFrame({"dim": [group["dim"].iloc[0]], "queries": [data]})

    keyed = queries.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    bundles = keyed.groupBy("dim", "block").applyInPandas(bundle, "dim int, queries binary")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, asked in zip(batch.column(0), batch.column(1)):
                ids, vectors = pickle.loads(asked.as_py())
                best, found = pickle.loads(tree.as_py()).search(ids, vectors, k, factor)
                held = np.isfinite(best)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, held.sum(axis=1))), pa.array(found[held]), pa.array(best[held])], names=["query_id", "id", "distance"])

    shards = index.groupBy("dim").agg(F.max("shard").alias("last"))
    copies = bundles.join(shards, "dim").select("dim", F.explode(F.sequence(F.lit(0), "last")).alias("shard"), "queries")
    at = 4 * index.sparkSession.sparkContext.defaultParallelism, "dim", "shard"  # small rows, but long work on each
    pairs = index.repartition(*at).join(copies.repartition(*at).hint("merge"), ["dim", "shard"]).select("tree", "queries")
    answers = pairs.mapInArrow(answer, "query_id long, id long, distance double").dropDuplicates(["query_id", "id", "distance"])
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by exact search over all of them."""
    rows = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id", "embedding")
    found = search(materialize(build_index(rows)), rows.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
