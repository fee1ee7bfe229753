"""Vectorised hashing of the words of whole Arrow text batches.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Each word gets a 64-bit hash of its bytes; runs of words get rolling hashes
of those. Everything is numpy over the UTF-8 buffer, in blocks, so memory
stays a small multiple of one text however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _BLOCK + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, x in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, x, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _block_words(block: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in one block; ``breaks`` are the
    places where a new text begins."""
    inside = ~_SPACE[block]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power(len(block) + 1)
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(table[block] * up[:len(block)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    return mix(h + (ends - starts).astype(np.uint64) * _BASE), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``. ``fold_case`` reads A-Z as a-z."""
    table = _FOLDED if fold_case else _BYTES
    hashes, places = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + _BLOCK, end)
        if stop < end:
            gaps = np.flatnonzero(_SPACE[data[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:  # a word longer than a block stays whole
                while stop < end and not _SPACE[data[stop]]:
                    gaps = np.flatnonzero(_SPACE[data[stop:stop + _BLOCK]])
                    stop = stop + int(gaps[0]) if len(gaps) else min(stop + _BLOCK, end)
        lo, hi = np.searchsorted(offsets, [at + 1, stop])
        breaks = np.unique(offsets[lo:hi]) - at
        h, s = _block_words(data[at:stop], breaks, table)
        hashes.append(h)
        places.append(s + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words (empty if there are fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * _BASE + words[i:i + n]
    return mix(total + np.uint64(length))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``length`` words; a shorter text
    counts as one run, an empty text has none."""
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(length, len(words))))


def text_groups(offsets: np.ndarray, size: int = 1 << 22):
    """Ranges of texts holding about ``size`` bytes each, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)
