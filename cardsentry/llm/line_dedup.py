"""Removal of lines that repeat across a corpus, exactly or up to a few typing differences.

Lines that are equal (but for the case of A-Z and outer white space) are one by hash.  Lines
of fewer than 20 characters must be equal in this sense.  For longer
lines within ``edits`` changes of each other, every line is cut into ``edits``
+ 1 segments: two such lines share at least one whole segment at nearly the
same place.  Each line looks up the substrings of its own that could be a
segment of a line of its length or up to ``edits`` shorter.  Only keys met by
different lines go on; the lines of a key are fetched to one place and verified
by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.buckets import meetings, runs
from cardsentry.llm.components import broadcast_if_small, components
from cardsentry.llm.text_batches import lower_a_to_z, map_text, mix, span_hashes, utf8
from cardsentry.session import materialize, table_path

EDITS = 2
#: Shorter lines must be equal: two changes in a few characters make another line.
MIN_FUZZY_CHARS = 20
#: Lines of one key compared at once; more are split, and every two of their parts meet.
BLOCK = 2000


def _line_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Characters of all texts in lower case (A-Z) and, per line with a word: start, end, text, number in its text."""
    data, offsets = utf8(texts)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint32(32), chars)
    feeds = np.flatnonzero(chars == 10)
    held = np.flatnonzero(np.diff(at))
    starts = np.sort(np.concatenate([feeds + 1, at[held]]))
    ends = np.sort(np.concatenate([feeds, at[held + 1]]))
    visible = np.flatnonzero(~((chars == 32) | ((chars >= 9) & (chars <= 13))))
    low, high = np.searchsorted(visible, starts), np.searchsorted(visible, ends)
    full = high > low
    begin, end = visible[low[full]], visible[high[full] - 1] + 1
    text = np.searchsorted(at, begin, side="right") - 1
    return chars, begin, end, text, np.searchsorted(feeds, begin) - np.searchsorted(feeds, at[text])


def locate_lines(rows: DataFrame) -> DataFrame:
    """Every line with a word: ``id`` of its text, ``line`` from 0, its ``hash`` and number of characters."""

    def work(batch: pa.RecordBatch):
        chars, starts, ends, text, number = _line_spans(batch.column(1))
        yield {"id": batch.column(0).take(pa.array(text)), "line": number.astype(np.int32),
               "hash": span_hashes(chars, starts, ends).view(np.int64), "chars": ends - starts}

    return map_text(rows, work, "id long, line int, hash long, chars long")


def _segments(length: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the ``edits`` + 1 segments of lines of the given lengths, the longer ones last."""
    base, longer = length // (edits + 1), length % (edits + 1)
    size = base[:, None] + (np.arange(edits + 1) >= edits + 1 - longer[:, None])
    return np.cumsum(size, axis=1) - size, size


def segment_keys(rows: DataFrame, edits: int) -> DataFrame:
    """The keys by which lines find each other: ``key``, the line's ``hash``, and whether the key is a segment of its own."""

    def work(batch: pa.RecordBatch):
        chars, starts, ends, _, _ = _line_spans(batch.column(0))
        own = span_hashes(chars, starts, ends)
        own, first = np.unique(own, return_index=True)
        starts, length = starts[first], (ends - starts)[first]
        fuzzy = length >= MIN_FUZZY_CHARS
        own, starts, length = own[fuzzy], starts[fuzzy], length[fuzzy]
        keys, lines, segment = [], [], []
        for shorter in range(edits + 1):
            other = length - shorter
            at, size = _segments(other, edits)
            for i in range(edits + 1):
                low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
                for shift in range(low, high + 1):
                    place = at[:, i] + shift
                    ok = np.flatnonzero((place >= 0) & (place + size[:, i] <= length))
                    begin = starts[ok] + place[ok]
                    h = span_hashes(chars, begin, begin + size[ok, i])
                    keys.append(mix(h + (other[ok] * (edits + 1) + i).astype(np.uint64)))
                    lines.append(own[ok])
                    segment.append(np.full(len(ok), shorter == 0 and shift == 0))
        yield {"key": np.concatenate(keys).view(np.int64), "hash": np.concatenate(lines).view(np.int64), "segment": np.concatenate(segment)}

    return map_text(rows, work, "key long, hash long, segment boolean")


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit-parallel over a band of the 2 * edits + 1 diagonals that can matter:
    bit d of each level holds how far diagonal d comes, as a run of equal characters.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    # levels[e]: bit d is set if a[: j + d - edits] becomes b[:j] with at most e changes
    levels = [((1 << (e + 1)) - 1) << edits for e in range(edits + 1)]
    for j, c in enumerate(b):
        equal = places.get(c, 0) >> j & band  # bit d: a[j + d - edits] == c
        before, below_old, below_new = levels, 0, 0
        levels = []
        for e, old in enumerate(before):
            new = old & equal
            if e:
                new |= below_old | below_old >> 1  # replace; insert the character of b
                new |= below_new << 1  # delete a character of a
            levels.append(new & band)
            below_old, below_new = old, levels[-1]
        if not levels[-1]:
            return False
    return bool(levels[edits] >> (len(a) - len(b) + edits) & 1)


def _links(lines: list[str], own: np.ndarray, parts: np.ndarray | None, edits: int) -> list[tuple[int, int]]:
    """Pairs of indices that connect exactly the lines within ``edits`` changes, of which one has the key as its own segment.

    A change moves at most two characters between the letter counts of two
    lines, so lines whose counts differ by more are told apart at once.
    """
    letters = np.stack([np.bincount(np.frombuffer(x.encode("utf-32-le"), np.uint32) % 64, minlength=64) for x in lines]).astype(np.int32)
    label, out = np.arange(len(lines)), []
    for i in np.flatnonzero(own).tolist():
        near = np.abs(letters - letters[i]).sum(axis=1) <= 2 * edits
        if parts is not None:
            near &= parts != parts[i]
        for j in np.flatnonzero(near).tolist():
            if label[j] != label[i] and within_edits(lines[i], lines[j], edits):
                out.append((i, j))
                label[label == label[j]] = label[i]
    return out


def similar_lines(rows: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Links between different line hashes: columns ``a`` and ``b``; they connect all lines within ``edits`` changes."""
    keys = materialize(segment_keys(rows.select("text"), edits))
    met = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("segment").alias("segment"))
    met = materialize(met.where("low <> high and segment").select("key"))
    live = keys.join(broadcast_if_small(met), "key").groupBy("key", F.col("hash").alias("item")).agg(F.max("segment").alias("own"))
    live = materialize(live)
    wanted = materialize(live.select(F.col("item").alias("hash")).distinct())
    places = lines.join(broadcast_if_small(wanted), "hash").groupBy("hash").agg(F.min(F.struct("id", "line")).alias("at"))
    places = materialize(places.select("hash", "at.*"))
    texts = rows.join(broadcast_if_small(places), "id").select("hash", lower_a_to_z(F.trim(_line(F.col("text"), F.col("line")), F.lit(" \t\n\x0b\x0c\r"))).alias("text"))
    texts = texts.groupBy(F.col("hash").alias("item")).agg(F.max("text").alias("text"))
    placed = meetings(live, BLOCK).join(texts, "item").select("bucket", "part", "across", "item", "own", "text")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches):
            own, item = (bucket.column(c).to_numpy() for c in ("own", "item"))
            parts = bucket.column("part").to_numpy() if bucket.column("across")[0].as_py() else None
            found = np.array(_links(bucket.column("text").to_pylist(), own, parts, edits), np.int64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(item[found[:, 0]]), pa.array(item[found[:, 1]])], names=["a", "b"])

    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, "a long, b long")


def _line(text: Column, number: Column) -> Column:
    return F.get(F.split(text, "\n", -1), number)


def repeated_lines(docs: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line that has an equal or similar line anywhere else in the corpus, and the first of its class.

    Returns the id column, ``line`` (from 0, among all lines of the text),
    ``chars``, ``first_id`` and ``first_line`` (the first of all lines that
    links lead to, by id and line) and ``copies`` (lines in the class).  Lines
    without a word, null texts and rows without an id take no part.  Rows with
    equal ids and texts are one document.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")
    lines = materialize(locate_lines(rows))
    groups = materialize(components(similar_lines(rows, lines, edits)))
    known = lines.join(broadcast_if_small(groups), lines["hash"] == groups["id"], "left").select(lines["id"], "line", "chars", F.coalesce("least", "hash").alias("class"))
    classes = known.groupBy("class").agg(F.count("*").alias("copies"), F.min(F.struct("id", "line")).alias("first")).where("copies > 1")
    classes = materialize(classes.select("class", "copies", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line")))
    return known.join(broadcast_if_small(classes), "class").select(F.col("id").alias(id_column), "line", "chars", "first_id", "first_line", "copies")


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each document: its id or, where that is missing or shared by different texts, a hash above all ids."""
    text = F.xxhash64("doc_id", "text")
    shared = docs.select("doc_id", text.alias("h")).groupBy("doc_id").agg(F.min("h").alias("low"), F.max("h").alias("high"))
    shared = materialize(shared.where("low <> high").select("doc_id", F.lit(True).alias("_shared")))
    own = F.lit(1 << 62) + text.bitwiseAND(F.lit((1 << 62) - 1))
    rows = docs.join(broadcast_if_small(shared), "doc_id", "left")
    return rows.withColumn("_row", F.when(F.col("_shared") | F.col("doc_id").isNull(), own).otherwise(F.col("doc_id"))).select(*docs.columns, "_row")


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, similarity: float = 0.9) -> DataFrame:
    """``docs`` with each repeated line left only where it comes first; ``n_chars`` follows the text.

    A near-copy of one other document keeps the lines that come first in that
    one, for document-level deduplication to remove it whole; cut, it would
    stay as a scatter of its changed lines.  It is one if, with all other
    repeated lines cut from both, the lines they share make up ``similarity``
    of the characters of the two together.  That is more than the 0.8 of the
    near-duplicate search, because each changed line also changes the word
    windows that reach into its neighbours.  Every document keeps its row; rows
    that share an id but not the text, or have none, count as documents of
    their own, behind all others.
    """
    rows = _told_apart(docs)
    repeated = repeated_lines(rows, edits, "_row").where("_row <> first_id or line <> first_line")
    lines = repeated.groupBy("_row", "first_id").agg(F.collect_set(F.struct("line", "chars")).alias("lines"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"] + 1)  # with the line feed
    other = F.when(F.col("first_id") != F.col("_row"), F.struct("chars", "first_id"))
    found = materialize(lines.withColumn("chars", chars).groupBy("_row").agg(
        F.sum("chars").alias("cut"), F.max(other).alias("most"), F.collect_list(F.struct("first_id", F.col("lines.line").alias("line"))).alias("sources")))
    sizes = rows.select("_row", (F.length("text") + 1).alias("size")).groupBy("_row").agg(F.max("size").alias("size"))
    rest = materialize(sizes.join(found.select("_row", "cut"), "_row", "left").select("_row", (F.col("size") - F.coalesce("cut", F.lit(0))).alias("rest")))
    firsts = materialize(rest.join(found.select(F.col("most.first_id").alias("_row")).distinct(), "_row").select(F.col("_row").alias("first"), F.col("rest").alias("first_rest")))
    pairs = found.join(rest, "_row").join(broadcast_if_small(firsts), F.col("most.first_id") == F.col("first"), "left")
    copy = F.coalesce(F.col("most.chars") >= similarity * (F.col("rest") + F.col("first_rest")), F.lit(False))
    cut = F.flatten(F.transform(F.filter("sources", lambda s: ~F.col("_copy") | (s["first_id"] != F.col("first"))), lambda s: s["line"]))
    cut = materialize(pairs.withColumn("_copy", copy).select("_row", cut.alias("_cut")).where(F.size("_cut") > 0))
    joined = rows.join(broadcast_if_small(cut, 100_000), "_row", "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_cut", i)), "\n")
    carries = F.col("_cut").isNotNull()
    joined = joined.withColumn("text", F.when(carries, kept).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(carries, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(docs.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats elsewhere, with its class's first line."""
    return repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
