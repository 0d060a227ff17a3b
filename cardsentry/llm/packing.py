"""Packing of documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into full sequences of ``max_length`` tokens and
one piece for each binary digit of the rest, longest first.  Every piece is a
sequence of its own whose length is a power of two, so no sequence crosses
documents and none needs padding; training draws each batch from one bucket of
equal lengths.  The work is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.text_batches import map_text
from cardsentry.llm.word_ids import ENCODED_BYTES, tokenizer_file, word_tokenizer
from cardsentry.session import table_path


def binary_pieces(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece: its document's index, its start in the document, its length (a power of two)."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    digits = 1 << np.arange(max_length.bit_length() - 2, -1, -1) if max_length > 1 else np.zeros(0, np.int64)
    counts = np.concatenate([lengths[:, None] // max_length, (lengths[:, None] & digits) > 0], axis=1).astype(np.int64)
    sizes = np.concatenate([[max_length], digits]).astype(np.int64)
    length = np.repeat(np.tile(sizes, len(lengths)), counts.ravel())
    doc = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    ends = np.cumsum(length)
    before = np.concatenate([[0], np.cumsum(lengths)])[doc]
    return doc, ends - length - before, length


def pack(docs: DataFrame, tokenizer: str, max_length: int = 1024, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts every document's token ids into sequences of power-of-two length.

    Returns per piece: the id column, ``start`` (the document's tokens before
    it), ``length`` (the bucket), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` and ``sequence_id``.  Every document ends with ``end_id``,
    so a null or empty text is one sequence of one id.  Repeated rows are
    packed once each.  An empty table gives no sequences.
    """

    def work(batch: pa.RecordBatch):
        ids, n = word_tokenizer(tokenizer).encode(batch.column(1))
        ids = np.insert(ids, np.cumsum(n), end_id)
        n = n + 1
        doc, start, length = binary_pieces(n, max_length)
        offsets = np.concatenate([[0], np.cumsum(length * 4)])
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        yield {"id": batch.column(0).take(pa.array(doc)), "start": start, "length": length, "ids": pieces.cast(pa.binary()), "doc_tokens": n[doc]}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = map_text(rows, work, "id long, start long, length long, ids binary, doc_tokens long", ENCODED_BYTES)
    return pieces.withColumnRenamed("id", id_column).withColumn("sequence_id", F.monotonically_increasing_id())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 1024 tokens; returns one row with a checksum per piece."""
    return packed_digest(spark.read.parquet(table_path(data_dir, "documents")))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """``pack`` with the crc32 of each piece's ids beside them; a piece is a whole sequence, so it lies at offset 0."""
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn("offset", F.lit(0).cast("long"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """``packed_sequences`` with the checksums in place of the ids."""
    return packed_sequences(docs).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
