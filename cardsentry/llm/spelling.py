"""Spelling variants: words one edit apart, grouped under the most frequent form.

The letters of a word are hashed to eight symbols.  Words one edit apart stay at
most one edit apart when reduced in this way, so each reduced word generates
its whole one-edit neighbourhood, which is small because the alphabet is, and
is joined with the reduced vocabulary.  Reduced words are 64-bit hashes whose
neighbours follow by arithmetic, whatever the word's length.  What meets is
verified on the words themselves.

An edit reads the same from both ends.  So insertions need not be generated:
the longer word meets the shorter one by a deletion; and of two words of equal
length, the one with the lower symbol meets the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.components import broadcast_if_small
from cardsentry.llm.text_batches import lower_a_to_z, mix, utf8
from cardsentry.session import materialize

SYMBOLS = 8
MIN_CHARS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form must be.
DOMINANCE = 2
#: Symbols of words reduced at once, so that memory does not follow the batch.
SLICE = 1 << 19

_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, text_column: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased.  Shorter and rarer words than asked for are left out.  Null
    and empty texts have no words; repeated rows count each time.
    """
    low = lower_a_to_z(F.col(text_column).cast("string"))
    words = docs.select(F.explode_outer(F.split(low, r"[^a-zÀ-ÿ]+")).alias("word"))
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, np.uint64(base))
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _neighbourhoods(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each reduced word's hash; and the hashes one edit away from it or equal to it, with the index of their word.

    A reduced word is the sum of its symbols times the powers of a base, so a
    replaced symbol adds a difference, and a deleted one moves all behind it
    down by one power.
    """
    data, offsets = utf8(words)
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    symbol = (mix(points.astype(np.uint64) + np.uint64(1)) % np.uint64(SYMBOLS)) + np.uint64(1)
    length = np.diff(first)
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(points)) - first[word]
    power = _powers(int(length.max(initial=0)) + 1, _BASE)
    weight = power[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbol * weight, dtype=np.uint64)])
    own = total[first[1:]] - total[first[:-1]]
    before, after = total[:-1] - total[first[word]], total[first[word + 1]] - total[1:]
    keys, owners = [own, before + after * np.uint64(pow(_BASE, -1, 1 << 64))], [np.arange(len(own)), word]
    sizes = [length, length[word] - 1]
    for step in range(1, SYMBOLS):
        higher = np.flatnonzero(symbol + np.uint64(step) <= SYMBOLS)
        keys.append(own[word[higher]] + np.uint64(step) * weight[higher])
        owners.append(word[higher])
        sizes.append(length[word[higher]])
    keys = [mix(k ^ mix(n.astype(np.uint64))) for k, n in zip(keys, sizes)]
    return keys[0], np.concatenate(keys), np.concatenate(owners)


def reduced(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` with each word's reduced hash, ``own``, and those it generates, ``keys``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(np.diff(utf8(batch.column(0))[1])) // SLICE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                rows = batch.slice(a, b - a)
                own, keys, owner = _neighbourhoods(rows.column(0))
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.ones(len(keys), bool)  # deletions from a run of equal symbols are equal
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                at = np.searchsorted(owner[new], np.arange(len(own) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(keys[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own.view(np.int64)), lists], names=["word", "n", "own", "keys"])

    return vocabulary.select("word", "n").mapInArrow(work, "word string, n long, own long, keys array<long>")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of ``vocabulary`` (``word``, ``n``) that differ by one inserted, deleted or replaced character.

    Returns each pair once, as ``a``, ``n_a``, ``b`` and ``n_b``.
    """
    words = materialize(reduced(vocabulary))
    left = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode("keys").alias("key"), (F.col("own") == F.col("key")).alias("equal"))
    right = words.select(F.col("own").alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    met = left.join(broadcast_if_small(right), "key").where(~F.col("equal") | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b")


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """The form and the root of every word of ``vocabulary`` (``word``, each once, and ``n``, how often it occurs).

    A word's ``form`` is its most frequent near word (of equal ones the first in
    code-point order) if that is at least twice as frequent as the word, else
    null; ``form_n`` is how often the form occurs.  ``root`` is where the forms
    lead to, the word itself if it has none.  ``n_near`` counts near words.  A
    null word is left out, and an empty vocabulary gives no rows.
    """
    vocabulary = materialize(vocabulary.select("word", "n").where("word is not null"))
    pairs = materialize(near_words(vocabulary))
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("form"))).alias("most"))
    rows = vocabulary.join(near, "word", "left")
    leads = -F.col("most.order") >= DOMINANCE * F.col("n")
    rows = materialize(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(leads, F.col("most.form")).alias("form"), F.when(leads, -F.col("most.order")).alias("form_n")))
    roots = follow(rows.where("form is not null").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """Where the links from ``word`` to ``root`` end; every round doubles the distance, and frequencies bound it."""
    while True:
        links = materialize(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(broadcast_if_small(further), "root", "left_semi").isEmpty():
            return links
        links = links.join(broadcast_if_small(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
