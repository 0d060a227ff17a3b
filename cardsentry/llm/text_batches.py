"""Vectorised access to text columns inside Arrow tasks: slices, words, hashes, shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Text is processed in slices of about this many bytes, so memory follows the slice, not the batch.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SHINGLE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                     0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def map_text(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict] | None], schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Applies ``work`` to slices of ``df`` of about ``size`` bytes of text; it yields dicts of result columns.

    The last column of ``df`` must be the text.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size):
                for out in work(part):
                    yield pa.RecordBatch.from_arrays([_array(out[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of whole rows of about ``size`` bytes of text (a longer text stands alone).

    After the last run the memory that Arrow keeps for later goes back to the
    system: workers live on after their tasks, side by side with others.
    """
    if not batch.num_rows:
        return
    length = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(length, dtype=np.int64) - length) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end); null counts as empty."""
    return column_bytes(pc.fill_null(column, "").cast(pa.large_string()))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary column without nulls, and where each value starts (with the end)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(offsets) or data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes other than space and 0x09-0x0D), and each text's first word."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def _power(name: str, base: int, size: int) -> np.ndarray:
    """1, base, base squared ... modulo 2^64, kept for later calls."""
    if len(_powers.get(name, ())) < max(size, 1):
        steps = np.full(max(size, SLICE_BYTES * 5 // 4), np.uint64(base))
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand.

    Differences of one running sum of byte times power, divided by the power at the span's start.
    """
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", int(_BASE), n), dtype=np.uint64, out=total[1:])
    inverse = _power("down", pow(int(_BASE), -1, 1 << 64), n + 1)
    h = (total[ends] - total[starts]) * inverse[starts]
    return mix(h ^ ((ends - starts).astype(np.uint64) * _MIX[1]))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def lower_a_to_z(text: Column) -> Column:
    """A column's A-Z in lower case, all other characters as they are."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` word hashes that lie within one text, and each text's first window."""
    counts = np.diff(first)
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h += words[i : i + n] * _SHINGLE[i]
    whole = np.zeros(len(words) + 1, np.int64)
    held = counts >= width
    np.add.at(whole, first[:-1][held], 1)
    np.add.at(whole, first[1:][held] - width + 1, -1)
    return mix(h[np.cumsum(whole)[:n] > 0]), np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))])


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes, and where each text's set starts.

    Words are taken in lower case (A-Z only).  A text of fewer words has its
    whole sequence as its one shingle; a text without words has none.
    """
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    h, at = window_hashes(words, first, width)
    text = np.repeat(np.arange(len(column)), np.diff(at))
    counts = np.diff(first)
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            one = np.full(len(short), np.uint64(n))
            for i in range(n):
                one += words[first[short] + i] * _SHINGLE[i]
            h, text = np.concatenate([h, mix(one)]), np.concatenate([text, short])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.searchsorted(text[new], np.arange(len(column) + 1))
