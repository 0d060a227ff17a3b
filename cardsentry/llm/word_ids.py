"""Token ids of whole texts, with each distinct word tokenized once per worker.

A byte-level or word-level BPE never joins bytes across a space between two
visible characters, so a text's ids are its words' ids in a row.  The words'
ids are remembered; what is left to do for a batch of texts is to find its
distinct words and to put their ids in order.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsentry.llm.text_batches import column_bytes

#: Bytes that a worker may spend on remembered pieces, in each of two generations.
REMEMBERED_BYTES = 16 << 20
#: Longer pieces seldom come back and are not remembered.
REMEMBERED_CHARS = 40
#: What a remembered piece takes beside its characters and its value: two objects and their places in a dictionary.
_ENTRY_BYTES = 200
#: Pieces handed to a tokenizer as one text.
JOINED = 64
#: Texts handed to a tokenizer at once; the library's results take many times the room of their ids.
GROUPS = 256
#: Bytes of text to encode at once: each time, the remembered words are searched as a whole.
ENCODED_BYTES = 8 << 20


def _size(value: object) -> int:
    """About how many bytes a value holds beside the object itself."""
    if isinstance(value, tuple):
        return sum(50 + len(part) for part in value)
    return len(value) if isinstance(value, bytes) else 0


class WordMemo:
    """What ``compute`` returns for pieces of text, remembered within a bound; old pieces that are not asked for again go."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = REMEMBERED_BYTES):
        self._compute, self._limit = compute, limit
        self._new, self._old, self.bytes = {}, {}, 0

    def look_up(self, pieces: list[str]) -> list:
        """The value of each piece; no piece may stand in the list twice."""
        values = list(map(self._new.get, pieces))
        missing = [i for i, v in enumerate(values) if v is None]
        asked = []
        for i in missing:
            values[i] = self._old.get(pieces[i])
            if values[i] is None:
                asked.append(i)
        for i, value in zip(asked, self._compute([pieces[i] for i in asked])):
            values[i] = value
        for i in missing:
            if len(pieces[i]) <= REMEMBERED_CHARS:
                self._new[pieces[i]] = values[i]
                self.bytes += _ENTRY_BYTES + len(pieces[i]) + _size(values[i])
                if self.bytes > self._limit:
                    self._old, self._new, self.bytes = self._new, {}, 0
        return values


class SpacedWords:
    """What ``compute`` gives for texts, put together from what it gives for their pieces between spaces.

    ``compute`` takes pieces: one that starts with a space is the start of a
    text (that space is only its mark); any other has a space before it in the
    text.  It returns one value per piece.  Texts are only cut at spaces
    between two visible characters.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._memo = WordMemo(compute)

    def _values(self, pieces: pa.Array) -> list:
        return self._memo.look_up(pieces.to_pylist())

    def _joined(self, values: list, more: list) -> list:
        return values + more

    def look_up(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """The values of the distinct pieces of ``texts``, each piece's place among them, and each text's first piece.

        A null or empty text has no pieces.
        """
        filled = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        counts = np.zeros(len(texts), np.int64)
        if not len(filled):
            return [], counts[:0], np.zeros(len(texts) + 1, np.int64)
        split = pc.split_pattern(texts.take(pa.array(filled)), " ")
        at = split.offsets.to_numpy().astype(np.int64)
        pieces = split.values.slice(at[0], at[-1] - at[0])
        at -= at[0]
        first = np.zeros(len(pieces), bool)
        first[at[:-1]] = True
        pieces = pc.replace_with_mask(pieces, pa.array(first), pc.binary_join_element_wise("", pieces.filter(pa.array(first)), " "))
        coded = pieces.dictionary_encode()
        index, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        bare = pc.utf8_ltrim(words, " ")  # no piece holds a space but the mark
        whole = pc.and_(pc.equal(pc.utf8_trim_whitespace(bare), bare), pc.greater(pc.binary_length(bare), 0)).to_numpy(zero_copy_only=False)
        odd = np.flatnonzero(np.add.reduceat(~whole[index], at[:-1], dtype=np.int64))
        values, index = self._values(words.filter(pa.array(whole))), (np.cumsum(whole) - 1)[index]  # other pieces stand in odd texts only
        if len(odd):
            parts = [index[a:b] for a, b in zip(at, at[1:])]
            cut = [re.split(r"(?<=\S) (?=\S)", text) for text in texts.take(pa.array(filled[odd])).to_pylist()]
            for c in cut:
                c[0] = f" {c[0]}"
            places: dict[str, int] = {}
            for i, c in zip(odd.tolist(), cut):
                parts[i] = np.array([places.setdefault(piece, len(values) + len(places)) for piece in c])
            values = self._joined(values, self._values(pa.array(list(places), pa.string())))
            index, counts[filled] = np.concatenate(parts), list(map(len, parts))
        else:
            counts[filled] = np.diff(at)
        return values, index, np.concatenate([[0], np.cumsum(counts)])


class SpacedIds(SpacedWords):
    """:class:`SpacedWords` for ids, which it remembers side by side in columns, with their pieces.

    So they take a fraction of the room of :class:`WordMemo` and many more fit,
    but each look-up goes through all of them: it should be for many texts.
    When they outgrow ``limit`` bytes, only the pieces of the latest look-up stay.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], limit: int = 3 * REMEMBERED_BYTES):
        self._compute, self._limit = compute, limit
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    @property
    def bytes(self) -> int:
        return self._pieces.nbytes + self._ids.nbytes

    def _values(self, pieces: pa.Array) -> pa.Array:
        place = pc.index_in(pieces, value_set=self._pieces)
        new = place.is_null()
        missing = pieces.filter(new)
        at = place.fill_null(0).to_numpy().astype(np.int64)
        at[new.to_numpy(zero_copy_only=False)] = len(self._ids) + np.arange(len(missing))
        every = pa.concat_arrays([self._ids, self._compute(missing.to_pylist())])
        values = every.take(pa.array(at))
        self._pieces, self._ids = pa.concat_arrays([self._pieces, missing]), every
        if self.bytes > self._limit:
            short = pc.less_equal(pc.utf8_length(pieces), REMEMBERED_CHARS)
            self._pieces, self._ids = pieces.filter(short), values.filter(short)
            if self.bytes > self._limit:
                self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        return values

    def _joined(self, values: pa.Array, more: pa.Array) -> pa.Array:
        return pa.concat_arrays([values, more])


class WordTokenizer:
    """Encodes texts by a tokenizer file of the ``tokenizers`` library, word by word where that is exact."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._by_word = _cuts_at_spaces(json.loads(self._tokenizer.to_str()))
        self._words = SpacedIds(self._encode_words)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each piece; most go to the library many at a time, and are told apart by their places."""
        joined = [w for w in words if w[:1] != " "]
        groups = [f" {' '.join(joined[i : i + JOINED])}" for i in range(0, len(joined), JOINED)]
        ids, places, counts = array("I"), array("q"), []
        for i in range(0, len(groups), GROUPS):
            for e in self._tokenizer.encode_batch(groups[i : i + GROUPS], add_special_tokens=False):
                ids.extend(e.ids)
                places.extend([start for start, _ in e.offsets])
                counts.append(len(e))
        before = np.cumsum([0, *map(len, groups)])[:-1]
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)) + 1)
        cuts = np.searchsorted(np.frombuffer(places, np.int64) + np.repeat(before, counts), ends)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(joined), [None, pa.py_buffer(4 * np.append(0, cuts)), pa.py_buffer(ids.tobytes())])
        starts = pa.array(self._whole([w[1:] for w in words if w[:1] == " "]), pa.large_binary())
        first = np.array([w[:1] == " " for w in words], bool)
        place = np.where(first, len(joined) + np.cumsum(first), np.cumsum(~first)) - 1
        return pa.concat_arrays([found, starts]).take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row as unsigned 32-bit integers, and each text's number of ids; null counts as empty."""
        if not self._by_word:
            ids = self._whole([t or "" for t in texts.to_pylist()])
            return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        values, index, at = self._words.look_up(texts)
        return gather(values, index, at)


def gather(values: list[bytes] | pa.Array, index: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts together the ids of each piece of ``look_up``; returns them with each text's number of ids."""
    pieces = pa.array(values, pa.large_binary()).take(pa.array(index))
    data, ends = column_bytes(pieces)
    return data.view(np.uint32), np.diff(ends[at]) // 4


def _cuts_at_spaces(config: dict) -> bool:
    """Whether the tokenizer's pre-tokenizer always cuts before a space between two visible characters."""
    steps = config.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    return any(
        s.get("type") == "ByteLevel" and s.get("use_regex") and not s.get("add_prefix_space")
        or s.get("type") == "Split" and r"[^\s\p{L}\p{N}]+" in json.dumps(s.get("pattern")).replace("\\\\", "\\") and s.get("behavior") == "Removed"
        for s in steps
    )


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker, shared by the worker's tasks."""
    return WordTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
