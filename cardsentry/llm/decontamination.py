"""Passages of benchmark items inside documents, found by a prefix-filtered join of word shingles.

An item is cut into windows of ten words.  A document holds a window only if it
holds every three-word shingle of it, so one of them is enough to look for: the
rarest in the documents.  Shingles of the documents that occur in no item go at
once; the rest is counted, each window is joined by its rarest shingle, places
where it would not fit between the text's first and last word go, and what is
left is compared word by word.  All of it is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.components import broadcast_if_small
from cardsentry.llm.text_batches import lower_a_to_z
from cardsentry.session import materialize, table_path

WINDOW = 10
SHINGLE = 3
#: What stands between words, which are made of digits, letters and every character beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in a row, with A-Z in lower case."""
    return F.array_remove(F.split(lower_a_to_z(text), BETWEEN), "")


def shingles(rows: DataFrame, width: int) -> DataFrame:
    """Every ``width`` words in a row of ``words``, by their ``place`` and a hash, ``shingle``; other columns stay."""
    others = [c for c in rows.columns if c != "words"]
    parts = F.arrays_zip(*[F.slice("words", i + 1, F.greatest(F.size("words") - width + 1, F.lit(0))).alias(f"w{i}") for i in range(width)])
    # The outer form only saves Spark from splitting each text once more to see whether it has words.
    return rows.select(*others, F.posexplode_outer(parts).alias("place", "part")).where("place is not null").select(
        *others, "place", F.xxhash64(*[F.col(f"part.w{i}") for i in range(width)]).alias("shingle"))


def item_windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Every different window of the items: ``number``, ``words``, ``size``, ``width`` of its shingles, and the ``items`` that hold it."""
    texts = items.select(F.col(id_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = F.transform(starts, lambda i: F.slice("words", i, window))
    held = texts.where(F.size("words") > 0).select("item", F.explode(cut).alias("words"))
    held = held.groupBy("words").agg(F.collect_set("item").alias("items"))
    size = F.size("words")
    return held.select(F.monotonically_increasing_id().alias("number"), "words", size.alias("size"), F.least(size, F.lit(SHINGLE)).alias("width"), "items")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every place where a document holds ``window`` words in a row of an item.

    Returns the document's id column, ``row`` (a hash of its id and text, which
    tells rows of equal or missing ids apart), ``start`` and ``size`` of the
    passage in words, and ``items`` (the ids of all items that hold it, as
    strings).  An item of fewer words is one window; an item or document without
    words, or null, has none.  Repeated rows and repeated items are listed once.
    An item without an id is found, but has no id to add to ``items``.  Without
    documents or items there are no passages.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).cast("string").alias("text"))
    split = texts.select("row", words_of(F.col("text")).alias("words")).select("row", F.size("words").alias("n_words"), "words")
    windows = materialize(item_windows(items, window, item_column, item_text_column))
    wanted, met = [], []
    for width in [r[0] for r in windows.select("width").distinct().collect()] or [SHINGLE]:  # at most SHINGLE values
        wanted.append(shingles(windows.where(F.col("width") == width).select("number", "size", "words"), width))
        met.append(shingles(split, width))
    wanted = materialize(reduce(DataFrame.union, wanted))
    known = broadcast_if_small(materialize(wanted.select("shingle").distinct()))
    met = materialize(reduce(DataFrame.union, met).join(known, "shingle"))
    often = met.groupBy("shingle").agg(F.count("*").alias("often"))
    rarest = wanted.join(often, "shingle", "left").groupBy("number", "size").agg(
        F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), F.col("place").alias("offset"), "shingle")).alias("prefix"))
    rarest = materialize(rarest.where("prefix.often > 0").select("number", "size", "prefix.offset", "prefix.shingle"))
    start = F.col("place") - F.col("offset")
    fits = met.join(broadcast_if_small(rarest), "shingle").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
    spots = materialize(fits.groupBy("row").agg(F.collect_set(F.struct(start.alias("start"), "size", "number")).alias("spots")))
    asked = texts.join(broadcast_if_small(spots.select("row")), "row", "left_semi").join(spots, "row")
    cut = F.transform("spots", lambda s: F.struct(s["start"].alias("start"), s["number"].alias("number"), F.slice("words", s["start"] + 1, s["size"]).alias("held")))
    found = asked.select("id", "row", "spots", words_of(F.col("text")).alias("words")).select("id", "row", F.explode(cut).alias("at"))
    same = found.select("id", "row", "at.*").join(windows, "number").where(F.col("held") == F.col("words"))
    return same.select(F.col("id").alias(id_column), "row", "start", "size", "items").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per document: the id column, ``n_words``, ``n_hit`` (words inside any passage) and ``items`` (sorted ids of the items it holds).

    Every row of ``docs`` gives one row, repeated ones too; see :func:`find_passages` for the other cases.
    """
    passages = materialize(find_passages(docs, items, window, id_column, text_column, item_column, item_text_column))
    end = F.col("start") + F.col("size")
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = passages.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    held = passages.select("row", F.explode("items").alias("item")).distinct().groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    n_words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), BETWEEN), "")).cast("long")
    rows = docs.select(id_column, F.xxhash64(id_column, text_column).alias("row"), n_words.alias("n_words"))
    return rows.join(hit.join(held, "row", "left"), "row", "left").select(
        id_column, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a checksum of those items' ids."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
