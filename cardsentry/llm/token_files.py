"""Token-id files: whole corpora as Simple-8b words in ascending document order.

A folder of token files is written and read by Spark.  Each row is one
document: its id, its number of ids, its words, and the first word of each
block (see ``simple8b``).  ``part`` numbers the files in document order and
``start_in_part`` counts the ids before the document in its file, so a
document's place in the whole corpus needs only one sum per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm import simple8b
from cardsentry.llm.text_batches import map_text, slices
from cardsentry.llm.word_ids import ENCODED_BYTES, tokenizer_file, word_tokenizer
from cardsentry.session import run_dir, table_path

_COLUMNS = {"part": pa.int32(), "start_in_part": pa.int64(), "doc_id": pa.int64(), "n_tokens": pa.int64(),
            "words": pa.binary(), "block_words": pa.binary()}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text, ends it with ``end_id`` and writes the ids in ascending document order.

    A null or empty text is the end id alone.  Repeated rows are written once
    each, side by side; rows with a null id come first.  An empty table gives
    an empty folder of files.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in (s for b in batches for s in slices(b, ENCODED_BYTES)):
            ids, n = word_tokenizer(tokenizer).encode(batch.column(1))
            ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
            words, first, blocks = simple8b.encode(ids, n)
            block = np.concatenate([[0], np.cumsum(blocks)])
            cut = np.append(first, len(words))[block]
            columns = [
                np.full(len(n), part, np.int32), start + np.cumsum(n) - n, batch.column(0), n,
                [words[a:b].tobytes() for a, b in zip(cut, cut[1:])],
                [(first[a:b] - c).astype(np.uint32).tobytes() for a, b, c in zip(block, block[1:], cut)],
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _COLUMNS.values())], names=list(_COLUMNS))
            start += int(n.sum())

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(work, "part int, start_in_part long, doc_id long, n_tokens long, words binary, block_words binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decodes token files: ``doc_id``, ``start`` (ids of all documents before), ``ids`` (little-endian unsigned 32-bit)."""

    def work(batch: pa.RecordBatch):
        n = batch.column(3).to_numpy(zero_copy_only=False)
        words = [np.frombuffer(b, np.uint64) for b in batch.column(5).to_pylist()]
        first = [np.frombuffer(b, np.uint32).astype(np.int64) for b in batch.column(4).to_pylist()]
        offset = np.cumsum([0, *map(len, words)])
        sizes = np.concatenate([np.minimum(k - simple8b.BLOCK * np.arange(len(f)), simple8b.BLOCK) for k, f in zip(n, first)])
        ids = simple8b.decode(np.concatenate(words), np.concatenate([f + o for f, o in zip(first, offset)]), sizes).astype(np.uint32)
        end = np.cumsum(n)
        yield {"part": batch.column(0), "start_in_part": batch.column(1), "doc_id": batch.column(2), "ids": [ids[a:b].tobytes() for a, b in zip(end - n, end)]}

    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = map_text(stored.select("part", "start_in_part", "doc_id", "n_tokens", "block_words", "words"), work, "part int, start_in_part long, doc_id long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "ids")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids to token files, reads them back, and returns each document's place and checksum."""
    path = f"{run_dir(spark, 'token_files')}/ids"
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
