"""Byte-level BPE encoding and decoding in padded numpy matrices.

Pieces of the split pattern are laid out as rows of byte ids, in one matrix
per length bucket.  Each round looks up every adjacent pair of every row in a
hash table, merges each row's leftmost pair of least rank, and closes the gap;
rows without a pair to merge leave the matrix.  A very long piece merges many
places of its pair of least rank in one round, so that a text of one unbroken
million-letter word takes seconds.  The tasks encode each distinct
word once and put the texts together from their words.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.text_batches import map_text
from cardsentry.llm.word_ids import SpacedWords, gather, tokenizer_file
from cardsentry.session import table_path

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cells of one matrix at most, so a very long piece is alone in its own.
_CELLS = 1 << 21
#: Pieces of more bytes merge many places at once, since one merge a round would take the square of their length.
_LONG = 1024
_NONE = np.int32(np.iinfo(np.int32).max)


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Rank of each mergeable pair of ids, in an open-addressing hash table probed for whole matrices."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens) if t}
        found = [(ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        keys, ranks = (np.array(x, dtype=np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        self._bits = max(4, int(4 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, np.int32)
        slot, left = self._slot(keys), np.arange(len(keys))
        self._probes = 0
        while len(left):  # all keys try their slot at once; those that lose it try the next
            free = left[self._keys[slot[left]] < 0]
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot[left]] == keys[left]
            self._ranks[slot[left[placed]]] = ranks[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self._bits) - 1)
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the largest integer where it cannot be merged or an id is negative."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slot(keys)
        out = np.where(self._keys[slot] == keys, self._ranks[slot], _NONE)
        open_ = np.flatnonzero((self._keys[slot] != keys) & (self._keys[slot] >= 0))
        keys = keys[open_]
        for _ in range(self._probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self._bits) - 1)
            held = self._keys[slot[open_]]
            hit = held == keys
            out[open_[hit]] = self._ranks[slot[open_[hit]]]
            go = ~hit & (held >= 0)
            open_, keys = open_[go], keys[go]
        return out


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.tokens = read_ranks(path)
        self._decimal = [f" {i}" for i in range(len(self.tokens))]
        self._ids = {t: i for i, t in enumerate(self.tokens) if t}
        self._bytes = np.array([self._ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self._table = PairTable(self.tokens)
        self._split = regex.compile(pattern)
        self._words = SpacedWords(self._word_values)

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece by itself; a piece that is a token as a whole is that token."""
        out: list[list[int]] = [[self._ids[p]] if p in self._ids else [] for p in pieces]
        for i, p in enumerate(pieces):
            if len(p) > _LONG and not out[i]:
                out[i] = self._merge_long(p)
        todo = sorted((len(p), i) for i, p in enumerate(pieces) if p and not out[i])
        at = 0
        while at < len(todo):
            width = max(4, 1 << (todo[at][0] - 1).bit_length())  # the bucket's longest piece
            end = at
            while end < len(todo) and todo[end][0] <= width and (end == at or (end - at) * width < _CELLS):
                end += 1
            rows = [i for _, i in todo[at:end]]
            for i, ids in zip(rows, self._merge([pieces[i] for i in rows], todo[end - 1][0])):
                out[i] = ids
            at = end
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Merges all rows of one bucket, one pair per row and round, until none is left."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < length[:, None]] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), _NONE, np.int32)
        ranks[:, :-1] = self._table.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        live, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(live):
            place = ranks.argmin(axis=1)  # the leftmost of the least
            rank = ranks[np.arange(len(live)), place]
            done = rank == _NONE
            if done.any():
                for row, i, n in zip(ids[done].tolist(), live[done].tolist(), length[done].tolist()):
                    out[i] = row[:n]
                ids, ranks, live, length, place, rank = (x[~done] for x in (ids, ranks, live, length, place, rank))
                if not len(live):
                    break
                width = int(length.max())
                ids, ranks = ids[:, :width], ranks[:, :width]
            rows = np.arange(len(live))
            source = np.arange(width - 1) + (np.arange(width - 1) > place[:, None])
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[rows, place] = rank
            length, width = length - 1, width - 1
            inner = np.flatnonzero(place > 0)
            ranks[inner, place[inner] - 1] = self._table.ranks(ids[inner, place[inner] - 1], ids[inner, place[inner]])
            ranks[rows, place] = _NONE
            inner = np.flatnonzero(place + 1 < length)
            ranks[inner, place[inner]] = self._table.ranks(ids[inner, place[inner]], ids[inner, place[inner] + 1])
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merges one piece, in each round all places of the pair of least rank, from the left.

        A merge may make a pair of still lower rank, which must then come first;
        the round ends with the first such merge.
        """
        ids = self._bytes[np.frombuffer(piece, np.uint8)]
        ranks = np.append(self._table.ranks(ids[:-1], ids[1:]), _NONE)
        while (rank := ranks.min()) < _NONE:
            at = np.flatnonzero(ranks == rank)
            order = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
            at = at[(order - first) % 2 == 0]  # of places that overlap, every other one
            around = np.concatenate([[-1], ids, [-1]])
            left = np.where(np.diff(at, prepend=-9) == 2, rank, around[at])  # the place before may have merged just now
            merged = np.full(len(at), rank)
            lower = np.minimum(self._table.ranks(left, merged), self._table.ranks(merged, around[at + 3])) < rank
            at = at[: lower.argmax() + 1] if lower.any() else at
            ids[at] = rank
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, ranks = ids[keep], ranks[keep]
            new = at - np.arange(len(at))
            new = np.concatenate([new, new[new > 0] - 1])
            ranks[new] = self._table.ranks(ids[new], np.append(ids, np.int32(-1))[new + 1])
        return ids.tolist()

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        split = [self._split.findall(w[1:] if w[:1] == " " else f" {w}") for w in words]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for s in split for p in s))}
        ids = self.encode_pieces([p.encode() for p in distinct])
        return [[i for p in s for i in ids[distinct[p]]] for s in split]

    def _word_values(self, words: list[str]) -> list[tuple[bytes, bytes, str]]:
        """Each word's ids as little-endian unsigned 32-bit, decoded from them its bytes, and its ids in decimal."""
        decimal = self._decimal
        return [(array("I", i).tobytes(), self.decode(i), "".join([decimal[x] for x in i])) for i in self._word_ids(words)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join([self.tokens[i] for i in ids])

    def encode(self, text: str | None) -> list[int]:
        """Ids of one text; null counts as empty."""
        return self.ids(pa.array([text], pa.string()))[0].tolist()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids."""
        values, index, at = self._words.look_up(texts)
        return gather([v[0] for v in values], index, at)

    def digests(self, texts: pa.Array) -> tuple[list[int], list[str], list[str]]:
        """Each text's number of ids, the sha256 of the decimal ids joined by a space, and that of the decoded bytes."""
        values, index, at = self._words.look_up(texts)
        size = np.array([len(v[0]) // 4 for v in values], np.int64)
        decoded, decimal = [v[1] for v in values].__getitem__, [v[2] for v in values].__getitem__
        ids, text = [], []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            words = index[a:b].tolist()
            ids.append(hashlib.sha256("".join(map(decimal, words))[1:].encode()).hexdigest())
            text.append(hashlib.sha256(b"".join(map(decoded, words))).hexdigest())
        return np.diff(np.concatenate([[0], np.cumsum(size[index])])[at]), ids, text


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per rank file and worker, with its memory of words."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text; returns the id column and ``ids`` (little-endian unsigned 32-bit).

    A null or empty text has no ids.  Repeated rows are encoded once each.
    """

    def work(batch: pa.RecordBatch):
        ids, n = byte_bpe(ranks).ids(batch.column(1))
        ends = np.cumsum(n)
        yield {"id": batch.column(0), "ids": [ids[a:b].tobytes() for a, b in zip(ends - n, ends)]}

    return map_text(_rows(docs, id_column, text_column), work, "id long, ids binary").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, ranks: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes of each row of ``encode_documents``, as column ``bytes``; null ids give null."""

    def work(batch: pa.RecordBatch):
        coder = byte_bpe(ranks)
        yield {"id": batch.column(0), "bytes": [None if b is None else coder.decode(np.frombuffer(b, np.uint32).tolist()) for b in batch.column(1).to_pylist()]}

    return map_text(encoded.select(F.col(id_column).alias("id"), "ids"), work, "id long, bytes binary").withColumnRenamed("id", id_column)


def digest_documents(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes and decodes every text and returns only checksums: a row of fixed size per document.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by one space;
    ``decoded_sha256`` of the bytes that the ids decode to.
    """

    def work(batch: pa.RecordBatch):
        n, ids, decoded = byte_bpe(ranks).digests(batch.column(1))
        yield {"id": batch.column(0), "n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}

    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_text(_rows(docs, id_column, text_column), work, schema).withColumnRenamed("id", id_column)


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents by the 50k byte-level vocabulary, decodes the ids, and returns both checksums."""
    return digest_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file("byte_bpe_50k.tiktoken"))
