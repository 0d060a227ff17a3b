"""Quality rules: simple text statistics and the perplexity of an n-gram language model.

The model is a modified Kneser-Ney model of characters, counted by Spark over
all documents.  Characters fall into 48 classes, so there are at most 48^4
four-grams however large the corpus is, and the model can be broadcast.  It is
kept as sorted arrays of n-gram keys, looked up for whole batches of text.  A
document is rejected when its perplexity lies outside the band of its
language: too high for garbled text, too low for text that repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.text_batches import map_text, slices, span_hashes, utf8, window_hashes, word_spans
from cardsentry.session import materialize, table_path

ORDER = 4
CLASSES = 48
#: Punctuation with a class of its own.
_MARKS = ".,;:!?'\"-"
SYMBOLS = b"#*$%&|<>"
#: Languages with a band of their own; more than this are refused, since all bands go to every task.
MAX_LANGUAGES = 1000


def _class_table() -> np.ndarray:
    """Class of each code point below 65536: space, 26 letters without case, digits, marks, symbols, and ten for the rest."""
    table = 38 + np.arange(1 << 16) % 10
    table[[32, *range(9, 14)]] = 0
    for first in (65, 97):
        table[first : first + 26] = np.arange(1, 27)
    table[48:58] = 27
    table[[ord(c) for c in _MARKS]] = np.arange(28, 37)
    table[list(SYMBOLS)] = 37
    return table.astype(np.int32)


_TABLE = _class_table()


def ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character the key of the n-gram that ends there, and where each text starts.

    A text is taken to follow a space; characters before its start count as spaces.
    """
    data, offsets = utf8(texts)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    padded = np.zeros(len(chars) + (ORDER - 1) * len(texts), np.int32)
    place = np.arange(len(chars)) + (ORDER - 1) * (text + 1)
    padded[place] = np.where(chars < 1 << 16, _TABLE[chars & 0xFFFF], 38 + chars % 10)
    keys = padded[place]
    for i in range(1, ORDER):
        keys += padded[place - i] * np.int32(CLASSES**i)
    return keys, starts


@dataclass(frozen=True)
class KneserNey:
    """Per order from the longest down: sorted keys, their log-probabilities; sorted contexts, their log back-off weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_prob(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each n-gram given those before it."""
        out, todo, size = np.zeros(len(keys)), np.arange(len(keys)), CLASSES**ORDER
        for seen, value, contexts, weight in self.levels:
            at = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
            hit = seen[at] == keys
            out[todo[hit]] += value[at[hit]]
            todo, keys = todo[~hit], keys[~hit]
            if not len(todo):
                return out
            context = keys // CLASSES
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[todo] += np.where(contexts[at] == context, weight[at], 0.0)
            size //= CLASSES
            keys = keys % size
        return out - np.log(CLASSES)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more."""
    n1, n2, n3, n4 = (np.count_nonzero(counts == i) for i in range(1, 5))
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> KneserNey:
    """Builds the model from the sorted keys of all n-grams of the longest order and how often each occurs."""
    levels = []
    for order in range(ORDER, 0, -1):
        cut = _discounts(counts)[np.minimum(counts, 3)]
        contexts, group = np.unique(keys // CLASSES, return_inverse=True)
        total, taken = np.bincount(group, counts), np.bincount(group, cut)
        levels.append((keys, (counts - cut) / total[group], contexts, taken / total))
        keys, counts = np.unique(keys % CLASSES ** (order - 1), return_counts=True)  # in how many contexts each is seen
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    lower, lower_keys = np.full(1, 1 / CLASSES), None
    for order, (keys, own, contexts, weight) in enumerate(reversed(levels), 1):
        below = lower[0] if lower_keys is None else lower[np.searchsorted(lower_keys, keys % CLASSES ** (order - 1))]
        lower, lower_keys = own + weight[np.searchsorted(contexts, keys // CLASSES)] * below, keys
        out.insert(0, (keys.astype(np.int32), np.log(lower), contexts.astype(np.int32), np.log(weight)))
    return KneserNey(out)


def fit(docs: DataFrame, text_column: str = "text") -> KneserNey | None:
    """Counts the n-grams of all texts and builds the model; None if there is no text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        for batch in (s for b in batches for s in slices(b)):
            found, n = np.unique(ngram_keys(batch.column(0))[0], return_counts=True)
            total[found] += n
        held = np.flatnonzero(total)
        for i in range(0, len(held), 1 << 16):
            part = held[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["key", "n"])

    rows = docs.select(F.col(text_column).cast("string").alias("text")).where("text is not null")
    table = rows.mapInArrow(count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    return kneser_ney(table["key"].to_numpy().astype(np.int64), table["n"].to_numpy()) if table.num_rows else None


def measure(docs: DataFrame, model: KneserNey | None, id_column: str = "doc_id", text_column: str = "text",
            language_column: str = "lang") -> DataFrame:
    """One row of statistics per text; a null text counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in five-word
    windows found twice or more in the text), ``entropy`` (negative log-probability of
    the text per letter or digit, so that junk between the words weighs on
    them; 0 without text), ``lang`` and ``text_hash``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch):
        texts = batch.column(3)
        data, offsets = utf8(texts)
        starts, ends, first = word_spans(data, offsets)
        head = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(head[ends] - head[starts])])
        symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
        yield {
            "id": batch.column(0), "lang": batch.column(1), "text_hash": batch.column(2), "n_words": np.diff(first), "word_chars": np.diff(chars[first]),
            "n_symbols": np.diff(symbols[offsets]), "n_dup_lines": _repeated_lines(texts),
            "n_repeat_words": _repeated_words(span_hashes(data, starts, ends), first), "entropy": _entropy(texts, shared.value),
        }

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(language_column).cast("string").alias("lang"),
                       F.xxhash64(text_column).alias("text_hash"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, entropy double"
    return map_text(rows, work, schema).withColumnRenamed("id", id_column)


def _entropy(texts: pa.Array, model: KneserNey | None) -> np.ndarray:
    keys, starts = ngram_keys(texts)
    if model is None or not len(keys):
        return np.zeros(len(texts))
    run = np.concatenate([[0.0], np.cumsum(model.log_prob(keys))])
    kind = keys % CLASSES
    said = np.concatenate([[0], np.cumsum((kind > 0) & ((kind < 28) | (kind > 37)))])
    return np.maximum(0.0, (run[starts[:-1]] - run[starts[1:]]) / np.maximum(1, said[starts[1:]] - said[starts[:-1]]))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        if text and "\n" in text:
            lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()]
            out[i] = len(lines) - len(set(lines))
    return out


def _repeated_words(words: np.ndarray, first: np.ndarray, width: int = 5) -> np.ndarray:
    """Per text, the words covered by windows that it holds more than once."""
    windows, at = window_hashes(words, first, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(at))
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    place = (np.arange(len(windows)) - at[text] + first[text])[again]
    np.add.at(covered, place, 1)
    np.add.at(covered, place + width, -1)
    run = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return np.diff(run[first])


def judge(measured: DataFrame, spread: float = 4.0) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the rows of ``measure``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated windows.  The others are held against the band of their language:
    the quartiles of its texts' entropies (copies count once), widened by ``spread`` times their distance
    and by a share for short texts, whose entropy varies by chance.  Rows
    without a language share one band.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed).withColumn("_lang", F.coalesce("lang", F.lit("")))
    texts = rows.where("not base_failed").groupBy("_lang", "text_hash").agg(F.min("entropy").alias("entropy"))
    quartiles = texts.groupBy("_lang").agg(F.percentile_approx("entropy", [0.25, 0.75], 10_000).alias("q"))
    bands = quartiles.select("_lang", F.col("q")[0].alias("_low"), F.col("q")[1].alias("_high")).limit(MAX_LANGUAGES + 1).collect()
    if len(bands) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    bands = measured.sparkSession.createDataFrame(bands, "_lang string, _low double, _high double")
    room = spread * (F.col("_high") - F.col("_low")) + 4 / F.sqrt(F.greatest(F.col("word_chars"), F.lit(1)))
    inside = F.col("entropy").between(F.col("_low") - room, F.col("_high") + room)
    return rows.join(F.broadcast(bands), "_lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("_lang", "_low", "_high")


def judged(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Statistics and verdict of every document, by a model and bands of the same documents."""
    return judge(materialize(measure(docs, fit(docs), id_column=id_column)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of all documents: base rules, then the perplexity band of the language."""
    return judged(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.exp("entropy").alias("perplexity"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, each by its own text, whatever its id."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "lang", "text"))
    return rows.join(judged(rows, "_row").where("kept").select("_row").distinct(), "_row", "left_semi").select(docs.columns)
