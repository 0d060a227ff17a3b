"""Simple-8b word-aligned integer coding, vectorised both ways.

A 64-bit word holds a 4-bit selector and as many ids as fit at that selector's
width.  Ids are coded in blocks of 1024, each starting at a word of its own;
the stored word offset of each block lets a reader decode any block alone and
all blocks at once.  An id of more than 60 bits follows an escape word whole.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids per word and bits per id of selectors 1 to 14; selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64], np.int64)
_ESCAPE = 14
#: Blocks coded at once, few enough for their arrays to stay in the processor's cache.
_AT_ONCE = 512
_SMALL = 1 << 16
_LIMITS = np.array([1 << int(w) for w in WIDTHS[:-1]], np.uint64)

_NEED = np.searchsorted(_LIMITS, np.arange(_SMALL, dtype=np.uint64), side="right").astype(np.int8)


def _needed(ids: np.ndarray) -> np.ndarray:
    """The densest selector that holds each id; small ids are looked up."""
    if ids.max(initial=0) < _SMALL:
        return _NEED[ids]
    return np.searchsorted(_LIMITS, ids, side="right").astype(np.int8)


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes several sequences of ids, stored one after the other in ``ids``.

    Returns the words of all sequences, the first word of each block, and each
    sequence's number of blocks.
    """
    blocks = -(-lengths // BLOCK)
    total = int(blocks.sum())
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks
    within = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    size = np.minimum(np.repeat(lengths, blocks) - within * BLOCK, BLOCK)
    parts = [_encode_blocks(ids[a:b], size[i : i + _AT_ONCE]) for i, a, b in _runs(size)]
    before = np.cumsum([0, *(len(words) for words, _ in parts)])
    return np.concatenate([w for w, _ in parts]), np.concatenate([f + b for (_, f), b in zip(parts, before)]), blocks


def _runs(size: np.ndarray) -> list[tuple[int, int, int]]:
    """The first block of each run of ``_AT_ONCE`` blocks, and where the run's ids start and end."""
    starts = np.arange(0, len(size), _AT_ONCE)
    ends = np.cumsum(np.add.reduceat(size, starts))
    return list(zip(starts.tolist(), [0, *ends[:-1].tolist()], ends.tolist()))


def _encode_blocks(ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of blocks of ``size`` ids each, and each block's first word."""
    gap = int(COUNTS[0])  # room after each block for a last word that is not full
    start = np.cumsum(size + gap) - size - gap
    place = np.arange(len(ids)) + gap * np.repeat(np.arange(len(size)), size)
    flat = np.zeros(len(ids) + gap * len(size), np.uint64)
    flat[place] = ids
    need = np.zeros(len(flat) + gap, np.int8)
    need[place] = _needed(ids)
    best = np.full(len(flat), _ESCAPE, np.int8)
    most, held = need, 1  # most: the largest need of this many ids from here on
    for choice in range(_ESCAPE - 1, -1, -1):  # where a choice fits, all less dense ones do
        while held < COUNTS[choice]:
            step = min(held, int(COUNTS[choice]) - held)
            most = np.maximum(most[:-step], most[step:])
            held += step
        best -= most[: len(flat)] <= choice
    first = np.zeros(len(flat), bool)
    jump, at, end = COUNTS[best], start, start + size
    while len(at):  # all blocks move on by one word at a time
        first[at] = True
        at = at + jump[at]
        live = at < end
        at, end = at[live], end[live]
    begin = np.flatnonzero(first)
    choice = best[begin]
    escape = choice == _ESCAPE
    slot = np.cumsum(1 + escape) - 1 - escape
    words = np.zeros(len(begin) + int(escape.sum()), np.uint64)
    for c in np.flatnonzero(np.bincount(choice)):
        pick = np.flatnonzero(choice == c)
        at = begin[pick]
        if c == _ESCAPE:
            words[slot[pick] + 1] = flat[at]
        word = np.full(len(pick), np.uint64(c + 1) << np.uint64(60))
        for i in range(COUNTS[c] if c != _ESCAPE else 0):
            word |= flat[i:][at] << np.uint64(i * WIDTHS[c])
        words[slot[pick]] = word
    return words, slot[np.searchsorted(begin, start)]


def decode(words: np.ndarray, first_words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks that start at ``first_words`` and hold ``sizes`` ids each, one after the other."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    escape = selector == _ESCAPE + 1
    if escape.any():  # in a run of words that look like escapes, every other one is an id
        run = np.arange(len(words)) - np.maximum.accumulate(np.where(escape, -1, np.arange(len(words)))) - 1
        escape &= run % 2 == 0
    coded = np.ones(len(words), bool)
    coded[1:] = ~escape[:-1]
    at = np.flatnonzero(coded)
    choice = selector[at] - 1
    block = np.searchsorted(first_words, at, side="right") - 1
    count = COUNTS[choice]
    before = np.cumsum(count) - count
    before -= before[np.searchsorted(at, first_words)][block]  # ids before each word in its block
    start = (np.cumsum(sizes) - sizes)[block] + before
    end = np.cumsum(sizes)[block]
    out = np.zeros(int(sizes.sum()), np.uint64)
    for c in np.unique(choice):
        pick = np.flatnonzero(choice == c)
        if c == _ESCAPE:
            out[start[pick]] = words[at[pick] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[c])) - 1)
        for i in range(COUNTS[c]):
            held = pick[start[pick] + i < end[pick]]
            out[start[held] + i] = (words[at[held]] >> np.uint64(i * WIDTHS[c])) & mask
    return out
