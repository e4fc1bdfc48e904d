"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a longest run of bytes that are no separators.  Words and word sequences
are compared by 64-bit hashes, so a whole batch is handled without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 250_000  # the arrays made from a slice take some 40 times as much
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """Texts first .. first + len(bounds) - 2 of a batch; text i is data[bounds[i]:bounds[i+1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    text: np.ndarray  # index of the word's text within the slice
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a batch into runs of whole texts of about ``most`` bytes; null counts as empty.

    A longer text is a slice of its own, so memory is bounded by the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base & _MASK, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each data[start:end]; equal bytes give equal hashes."""
    up, down = _powers(max(len(data), 1 << 16))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    inside = ~separators[texts.data]
    n = len(inside)
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:], after[: max(n - 1, 0)] = inside, inside[1:]
    before[texts.bounds] = False
    after[texts.bounds[1:] - 1] = False
    start = np.flatnonzero(inside & ~before[:n])
    end = np.flatnonzero(inside & ~after[:n]) + 1
    counts = np.diff(np.searchsorted(start, texts.bounds))
    text = np.repeat(np.arange(len(counts)), counts)
    return Words(text, start, end, span_hashes(texts.data, start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hash[:n].copy()
    for k in range(1, size):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h += words.hash[k : k + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mixed(h[first]), first
