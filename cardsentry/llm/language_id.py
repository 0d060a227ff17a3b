"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per hash bucket and one
column per language; its size depends on the number of languages only, so it
is broadcast.  Both counting and scoring work on the characters of many texts
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.text_batches import map_text, utf8
from cardsentry.session import materialize, table_path

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
#: More languages than this are refused, since the model is held whole in every task.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by bucket (one spare row of zeros at the end) and language, and the languages."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each character n-gram of lower-cased texts, one row per length, and where each text starts.

    N-grams that would cross into the next text get the spare bucket.
    """
    data, offsets = utf8(pc.utf8_lower(texts))
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = heads[offsets]
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(chars))  # characters to the end of the text
    out = np.full((len(LENGTHS), len(chars)), BUCKETS, np.int32)
    h = np.zeros(len(chars), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        h[: len(chars) - n + 1] = (h[: len(chars) - n + 1] + chars[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if n in LENGTHS:
            out[LENGTHS.index(n)] = np.where(left >= n, h % np.uint32(BUCKETS), BUCKETS)
    return out, starts


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Counts n-grams per language over all rows of ``labelled`` with a text and a language.

    Every slice of texts is counted before the shuffle; only the counts per
    language and bucket reach the driver.  Without labelled rows the model
    knows no language.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where("lang is not null and text is not null")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        from cardsentry.llm.text_batches import slices
        for batch in (s for b in batches for s in slices(b)):
            buckets, starts = ngram_buckets(batch.column(1))
            coded = batch.column(0).dictionary_encode()
            names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            lang = np.repeat(code, np.diff(starts)).astype(np.int64) * (BUCKETS + 1)
            found = sum(np.bincount(lang + b, minlength=len(names) * (BUCKETS + 1)) for b in buckets).reshape(len(names), -1)
            docs = np.bincount(code, minlength=len(names))
            for i, name in enumerate(names):
                found[i, BUCKETS] = docs[i]  # the spare bucket's count is not needed; it carries the number of texts
                totals[name] = totals.get(name, 0) + found[i]
        for name, n in totals.items():
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held)), pa.array(held.astype(np.int32)), pa.array(n[held])], names=["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("found")).limit(MAX_LANGUAGES + 1).toArrow()
    if table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = table.sort_by("lang")
    n = np.zeros((BUCKETS + 1, table.num_rows))
    for i, found in enumerate(table.column("found")):
        n[found.values.field(0).to_numpy(), i] = found.values.field(1).to_numpy()
    docs, n = n[BUCKETS].copy(), n[:BUCKETS] + 1.0
    log_prob = np.zeros((BUCKETS + 1, table.num_rows), np.float32)
    log_prob[:BUCKETS] = np.log(n / n.sum(axis=0))
    return LanguageModel(tuple(table.column("lang").to_pylist()), log_prob, np.log(docs / max(docs.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds to each row's id ``lang_pred`` and ``score``, the posterior probability of that language.

    ``fit`` is the mean log-likelihood of the text's n-grams in that language,
    ``n_grams`` their number; the columns named by ``carry`` come along.

    A null text, one without any letter, and any text under a model without
    languages is undetermined (``und``) with score 0.  Ties go to the first
    language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch):
        model, texts = shared.value, batch.column(batch.num_columns - 1)
        n = len(texts)
        label, score, fit, n_grams = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
        if model.languages:
            buckets, starts = ngram_buckets(texts)
            total = np.tile(model.log_prior, (n, 1))
            for i in range(len(model.languages)):
                column = np.ascontiguousarray(model.log_prob[:, i])
                value = column[buckets[0]].astype(np.float64)
                for b in buckets[1:]:
                    value += column[b]
                run = np.concatenate([[0.0], np.cumsum(value)])
                total[:, i] += run[starts[1:]] - run[starts[:-1]]
            lettered = np.array(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist(), bool)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            label[lettered] = np.array(model.languages, object)[best[lettered]]
            score[lettered] = share[lettered]
            n_grams = sum(np.maximum(np.diff(starts) - k + 1, 0) for k in LENGTHS)
            fit = (total.max(axis=1) - model.log_prior[best]) / np.maximum(n_grams, 1)
        yield {"id": batch.column(0), "lang_pred": pa.array(label.tolist(), pa.string()), "score": score, "fit": fit, "n_grams": n_grams,
               **{name: batch.column(i) for i, name in enumerate(carry, 1)}}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), *carry, F.col(text_column).cast("string").alias("text"))
    carried = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in carry)
    return map_text(rows, work, "id long, lang_pred string, score double, fit double, n_grams long" + carried).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """Whether a document belongs to the fifth that is kept out of training, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every document's language from its text alone, learned on four fifths of the labelled documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    predicted = predict(docs, fit(docs.where(~F.coalesce(held_out(), F.lit(False)))))
    return predicted.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = 0.0, gap: float = 2.0) -> DataFrame:
    """The rows of ``docs`` whose language can be told from their text, after learning from their own labels.

    Rejected are null texts, texts without a letter, those whose best language
    is less likely than ``min_score``, and those that fit even that language
    badly, such as keyboard junk, code and languages without a label: their
    mean log-likelihood per n-gram lies more than ``gap`` below the median of
    the language's labelled texts (copies count once), or four times the
    distance of the quartiles if that is more.  Short texts get more room, as
    their mean varies by chance.  Without any labelled row nothing can be
    judged and all rows stay.
    """
    model = fit(docs)
    if not model.languages:
        return docs
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "lang", "text"))
    asked = rows.withColumn("_text", F.xxhash64("text")).withColumn("_labelled", F.col("lang").isNotNull())
    found = materialize(predict(asked, model, "_row", carry=("_text", "_labelled")).where(F.col("lang_pred") != UNDETERMINED))
    texts = found.where("_labelled").groupBy("lang_pred", "_text").agg(F.min("fit").alias("fit"))
    bands = texts.groupBy("lang_pred").agg(F.percentile_approx("fit", [0.25, 0.5, 0.75], 10_000).alias("q"))
    room = F.greatest(F.lit(gap), 4 * (F.col("q")[2] - F.col("q")[0])) + 25 / F.sqrt("n_grams")
    fits = F.coalesce(F.col("fit") >= F.col("q")[1] - room, F.lit(True))
    good = found.join(F.broadcast(bands), "lang_pred", "left").where(fits & (F.col("score") >= min_score)).select("_row")
    return rows.join(good.distinct(), "_row", "left_semi").select(docs.columns)
