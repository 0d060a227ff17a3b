"""Ranked lexical search over bit-sliced Bloom signatures.

The index keeps documents of like size in blocks.  A block is a matrix of bits
with a column per document: each term sets a few rows of its document's column,
once more for each number of occurrences in LEVELS that it reaches.  The rows
of a query term, put together by AND, show which documents may hold it and how
often at least; they may show too many, never too few.  Weighted sums of these
bitmaps are therefore upper bounds of all documents' scores.

A search scores the documents of the highest bounds exactly; the score that the
last wanted one reaches excludes every document with a lower bound.  All others
are read again and scored exactly.  Queries are searched in blocks, so what a
task and the driver hold is bounded by a block, not by the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.components import broadcast_if_small
from cardsentry.llm.text_batches import map_text, mix, slices, span_hashes, utf8, word_spans
from cardsentry.session import materialize, table_path

#: A term has rows of its own for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 3, 4, 6, 8, 12)
#: Rows that a term sets for each level.
HASHES = 6
#: Rows of a block for each term and level of the fullest document that it may hold.
ROOM = 10
#: How many times the wanted documents are scored first, since a bound can be high by chance.
TRIED = 4
BLOCK_DOCS = 4096
BLOCK_TERMS = 1 << 20
#: Characters of query text searched at once.
QUERY_CHARS = 1 << 20
_SEEDS = np.arange(1, max(LEVELS) * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Digits, letters in lower case and all bytes beyond ASCII stand for themselves, everything else for a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
INDEX_SCHEMA = "rows array<long>, sizes array<long>, bits binary, terms array<long>, holders array<long>"


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text by 64-bit hash: text, term, occurrences; and each text's number of terms with repeats."""
    data, offsets = utf8(texts)
    data = _LETTERS[data]
    starts, ends, first = word_spans(data, offsets)
    term, text = span_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((term, text))
    term, text = term[order], text[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(np.append(at, len(term))), np.diff(first)


def _rows(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """The signature rows of each term at a level, in a block of ``height`` rows."""
    h = mix(terms[:, None] + _SEEDS[(level - 1) * HASHES : level * HASHES])
    return ((h >> np.uint64(32)) * np.uint64(height) >> np.uint64(32)).astype(np.int64)


def _block(parts: list[tuple[np.ndarray, ...]], height: int) -> pa.RecordBatch:
    """One block of the index from documents' (row, size, document within the part, term, occurrences)."""
    at = np.cumsum([0, *(len(p[0]) for p in parts)])
    rows, sizes, _, term, times = (np.concatenate(c) for c in zip(*parts))
    doc = np.concatenate([p[2] + a for p, a in zip(parts, at)])
    cells = np.zeros((height, len(rows)), bool)
    for level in LEVELS:
        held = times >= level
        cells[_rows(term[held], level, height), doc[held, None]] = True
    terms, holders = np.unique(term, return_counts=True)
    columns = [rows, sizes, np.packbits(cells, axis=1).tobytes(), terms.view(np.int64), holders]
    return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=["rows", "sizes", "bits", "terms", "holders"])


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The signature blocks of all documents that hold a term; a document is named by a hash of its id and text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for part in (p for batch in batches for p in slices(batch)):
            text, term, times, size = text_terms(part.column(1))
            entries = np.bincount(text, weights=sum((times >= level).astype(np.int64) for level in LEVELS), minlength=len(size))
            heights = ROOM << np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64)
            for height in np.unique(heights[size > 0]).tolist():
                docs_in = np.flatnonzero((heights == height) & (size > 0))
                number = np.full(len(size), -1)
                number[docs_in] = np.arange(len(docs_in))
                own = number[text] >= 0
                held = waiting.setdefault(height, [])
                held.append((part.column(0).to_numpy()[docs_in], size[docs_in], number[text[own]], term[own], times[own]))
                if sum(len(p[0]) for p in held) >= BLOCK_DOCS or sum(len(p[3]) for p in held) >= BLOCK_TERMS:
                    yield _block(waiting.pop(height), height)
        for height, held in waiting.items():
            yield _block(held, height)

    rows = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(work, INDEX_SCHEMA)


@dataclass
class Queries:
    """A block of queries: their ids, their different terms in order, and which query holds which term how often."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        query, term, times, _ = text_terms(texts)
        terms, place = np.unique(term, return_inverse=True)
        return cls(ids, terms, query, place, times)


@dataclass
class Scoring:
    """A block of queries with the weight of each term, for a corpus of ``docs`` documents with ``words`` terms in all."""

    queries: Queries
    weight: np.ndarray
    docs: int
    words: int

    def gain(self, times: np.ndarray | int, size: np.ndarray) -> np.ndarray:
        """What a term of weight one adds to the score of documents of the given sizes that hold it ``times`` times."""
        return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * size * self.docs // self.words))

    def bounds(self, block: dict) -> np.ndarray:
        """An upper bound of the score of each document of an index block (columns) for each query (rows)."""
        q, size = self.queries, np.array(block["sizes"], np.int64)
        bits = np.frombuffer(block["bits"], np.uint8).reshape(-1, -(-len(size) // 8))
        most = [self.gain(level - 1, size) for level in LEVELS[1:]] + [np.full(len(size), 1_000_000)]
        steps = np.diff(most, axis=0, prepend=0)
        bound = np.zeros((len(q.ids), len(size)), np.int64)
        present = np.isin(q.terms, np.array(block["terms"], np.int64).view(np.uint64)) & (self.weight > 0)
        held = np.flatnonzero(present[q.term])
        held = held[np.argsort(q.term[held], kind="stable")]
        terms, first = np.unique(q.term[held], return_index=True)
        rows = np.stack([_rows(q.terms[terms], level, len(bits)) for level in LEVELS], axis=1)
        for i, (a, b) in enumerate(zip(first, [*first[1:], len(held)])):
            may = np.unpackbits(np.bitwise_and.reduce(bits[rows[i]], axis=1), axis=1, count=len(size))
            docs = np.flatnonzero(may[0])
            gain = (may[:, docs] * steps[:, docs]).sum(axis=0) * self.weight[terms[i]]
            for k in held[a:b].tolist():
                bound[q.query[k], docs] += gain * q.times[k]
        return bound

    def scores(self, texts: pa.Array, text: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a text and a query, both given by number."""
        q = self.queries
        owner, term, times, size = text_terms(texts)
        place = np.searchsorted(q.terms, term)
        known = np.flatnonzero(q.terms[np.minimum(place, len(q.terms) - 1)] == term) if len(q.terms) else place[:0]
        held = owner[known] * len(q.terms) + place[known]  # in order, as texts and terms are
        first = np.searchsorted(q.query, np.arange(len(q.ids) + 1))
        count = np.diff(first)[query]
        pair = np.repeat(np.arange(len(query)), count)
        entry = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + first[query][pair]
        wanted = text[pair] * len(q.terms) + q.term[entry]
        at = np.searchsorted(held, wanted)
        met = np.flatnonzero(held[np.minimum(at, len(held) - 1)] == wanted) if len(held) else at[:0]
        gain = self.gain(times[known][at[met]], size[text[pair[met]]])
        score = np.zeros(len(query), np.int64)
        np.add.at(score, pair[met], gain * self.weight[q.term[entry[met]]] * q.times[entry[met]])
        return score


def _weigh(index: DataFrame, queries: Queries) -> Scoring:
    """Counts the documents that hold each query term, and all documents and terms."""
    wanted = queries.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, holders in zip(batch.column(0), batch.column(1)):
                terms, holders = terms.values.to_numpy().view(np.uint64), holders.values.to_numpy()
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                found += np.where(terms[at] == wanted, holders[at], 0)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "holders"])

    total = index.agg(F.sum(F.size("sizes")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    docs, words = total[0] or 0, total[1] or 1
    holders = np.zeros(len(wanted), np.int64)
    for r in index.select("terms", "holders").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n")).collect():
        holders[r.term] = r.n
    weight = [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) if n else 0 for n in holders.tolist()]
    return Scoring(queries, np.array(weight, np.int64), docs, words)


def _best_bounds(index: DataFrame, scoring: Scoring, k: int) -> DataFrame:
    """Of each partition, the ``k`` documents of the highest bounds for each query."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(scoring.queries.ids)
        best, rows = np.zeros((n, k), np.int64), np.zeros((n, k), np.int64)
        for block in (b for batch in batches for b in batch.to_pylist()):
            bound = np.concatenate([best, scoring.bounds(block)], axis=1)
            named = np.concatenate([rows, np.broadcast_to(np.array(block["rows"], np.int64), (n, len(block["rows"])))], axis=1)
            top = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            best, rows = np.take_along_axis(bound, top, 1), np.take_along_axis(named, top, 1)
        query, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[query, place]), pa.array(best[query, place])], names=["query", "row", "bound"])

    order = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    found = index.select("rows", "sizes", "bits", "terms").mapInArrow(work, "query long, row long, bound long")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "row")


def _not_excluded(index: DataFrame, scoring: Scoring, least: np.ndarray) -> DataFrame:
    """All documents whose bound for a query is at least the given score, and above 0."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in batch.to_pylist()):
            query, doc = np.nonzero(scoring.bounds(block) >= np.maximum(least, 1)[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.array(block["rows"], np.int64)[doc])], names=["query", "row"])

    return index.select("rows", "sizes", "bits", "terms").mapInArrow(work, "query long, row long")


def _score(texts: DataFrame, asked: DataFrame, scoring: Scoring, k: int, item_type: str) -> DataFrame:
    """The ``k`` highest exact scores of each query among the documents asked for, with the query's id as ``item``."""
    asked = materialize(asked.groupBy("row").agg(F.collect_set("query").alias("queries")))  # at most a block of queries
    found = texts.join(broadcast_if_small(asked.select("row")), "row", "left_semi").join(asked, "row").select("id", "queries", "text")

    def work(batch: pa.RecordBatch):
        queries = batch.column(1)
        query, text = queries.flatten().to_numpy(), np.repeat(np.arange(len(queries)), queries.value_lengths().to_numpy())
        score = scoring.scores(batch.column(2), text, query)
        yield {"query": query, "item": scoring.queries.ids.take(pa.array(query)), "id": batch.column(0).take(pa.array(text)), "score": score}

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    scored = map_text(found, work, f"query long, item {item_type}, id long, score long").where("score > 0")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Ids and texts of the queries, as many at a time as hold QUERY_CHARS characters, one at least."""
    held, size = [], 0
    for row in items.toLocalIterator():
        if held and size + len(row[1] or "") > QUERY_CHARS:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[1] or "")
    if held:
        yield held


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that fit each item best: the item's id column, ``rank`` from 1, the document's id column, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  Rare terms weigh more, repeats in a document add less and
    less, and long documents are held to more.  Documents of equal score are
    ranked by id, those without one last.  Only scores above 0 count, so a
    null or empty item, and one whose terms occur nowhere, has no rows.
    Repeated documents each take a rank; repeated items are searched once, and
    items that share an id but not the text one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    index = materialize(build_index(docs, id_column, text_column))
    item_type = items.schema[item_column].dataType
    asked = items.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text")).distinct()
    best = spark.createDataFrame([], f"item {item_type.simpleString()}, rank int, id long, score long")
    for block in _query_blocks(asked):
        ids = spark.createDataFrame([(r[0],) for r in block], f"item {item_type.simpleString()}").toArrow().column(0).combine_chunks()
        scoring = _weigh(index, Queries.of(ids, pa.array([r[1] for r in block], pa.string())))
        first = materialize(_score(texts, _best_bounds(index, scoring, TRIED * k), scoring, k, item_type.simpleString()))
        least = np.zeros(len(block), np.int64)
        for r in first.where(F.col("rank") == k).collect():
            least[r["query"]] = r["score"]
        found = materialize(_score(texts, _not_excluded(index, scoring, least), scoring, k, item_type.simpleString()))
        best = best.union(found.select("item", "rank", "id", "score"))
    return best.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
