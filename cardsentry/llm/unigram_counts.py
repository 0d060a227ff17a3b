"""Token counts by a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; a Viterbi
pass over them carries the best score and its number of pieces.  Ties go as in
the tokenizer libraries: of equally good ways to reach a position, the one with
the longest last piece stays.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.text_batches import map_text
from cardsentry.llm.word_ids import SpacedWords, tokenizer_file
from cardsentry.session import table_path

SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece file with unigram scores.

    The file ranks its pieces by merge order, not by probability.  Zipf's law
    gives the piece of rank r a probability in proportion to 1 / (r + 2); its
    logarithm is rounded to 1/1024, so sums of scores are exact and ties are
    true ties in texts of any length.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): -round(1024 * math.log(rank + 2)) / 1024 for rank, i in enumerate(ids)}


class UnigramCounter:
    """Counts the tokens of texts whose spaces the tokenizer turns into marks, with one mark in front.

    A character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) or p.startswith(SPACE * 2) and p.strip(SPACE) for p in pieces):
            raise ValueError("a piece holds a space between visible characters, so words cannot be counted one by one")
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {p for p in pieces if len(p) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self._words = SpacedWords(lambda words: [self.count_marked(SPACE + w[w[:1] == " " :].replace(" ", SPACE)) for w in words])

    def count_marked(self, text: str) -> int:
        """The number of pieces on the best path through ``text``, whose spaces are marks already."""
        score, count = [0.0], [0]
        best, pieces, single, unknown = -math.inf, 0, self._single, self._unknown

        def close(end: int) -> None:  # all pieces up to ``end`` are seen, an unknown character comes last
            nonlocal best, pieces
            while len(score) <= end:
                char = text[len(score) - 1]
                if char not in single and score[-1] + unknown > best:
                    best, pieces = score[-1] + unknown, count[-1] + len(char.encode())
                score.append(best)
                count.append(pieces)
                best = -math.inf

        for last, (length, value) in self._automaton.iter(text):  # by end, the longest piece first
            if last >= len(score):
                close(last)
            start = last + 1 - length
            if score[start] + value > best:
                best, pieces = score[start] + value, count[start] + 1
        close(len(text))
        return count[-1]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens; a null or empty text has none."""
        values, index, at = self._words.look_up(texts)
        return np.diff(np.concatenate([[0], np.cumsum(np.array(values, np.int64)[index])])[at])


@lru_cache(maxsize=2)
def unigram_counter(path: str) -> UnigramCounter:
    """One counter per file and worker, with its memory of words."""
    return UnigramCounter(read_pieces(path))


def count_tokens(docs: DataFrame, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The number of unigram tokens of every text: the id column and ``n_tokens``.

    Repeated rows are counted once each; null and empty texts have 0 tokens.
    """

    def work(batch: pa.RecordBatch):
        yield {"id": batch.column(0), "n_tokens": unigram_counter(pieces).counts(batch.column(1))}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_text(rows, work, "id long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents, to plan token budgets and mixtures before tokenizing."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file("piece_bpe_32k.model"))
