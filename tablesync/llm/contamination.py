"""Benchmark items that occur in documents, with up to a fifth of their words edited.

Every word of a document starts a window of an item's size.  A random walk over the window
maps word edit distance to Hamming distance: step by step it writes down the current word
and then moves on or stays, as a hash of step and word decides, so windows that differ by an
edit soon walk in step again.  Windows that agree with an item on a few sampled steps of one
of many walks are candidates, and their edit distance is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tablesync.llm.tables import quoted, replacing
from tablesync.llm.words import Texts, Words, find_words, mixed, shingles, slices

MAX_EDITS = 0.2  # of an item's words
WALKS, SAMPLES = 24, 3
RUNS = (2, 3, 4)  # words in the runs that windows are first tested by
MIN_WORDS = 5
BLOCK_ITEMS = 20_000  # sent to the executors at once
SIZE_STEP = 1.1
NOT_LETTERS = np.isin(np.arange(256), [b for b in range(128) if not chr(b).isalnum()])
LEAK = StructType([StructField(c, LongType()) for c in ("item", "edits", "start", "end")])


class Group(NamedTuple):
    """Items of similar size, and the keys of their walks."""

    least: int
    most: int
    items: np.ndarray
    keys: list[np.ndarray]
    order: list[np.ndarray]


@lru_cache(maxsize=4096)
def _steps(size: int, walk: int) -> list[tuple[bool, np.uint64]]:
    """Whether each step of a walk is sampled, and the factor by which its word decides on moving."""
    random = np.random.default_rng([size, walk])
    sampled = set(random.choice(max(2, int(1.5 * size)), SAMPLES, replace=False).tolist())
    return [(step in sampled, np.uint64(random.integers(1 << 62) * 2 + 1)) for step in range(max(sampled) + 1)]


def _with_ends(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Put a zero after each text, ``ends`` being where texts end.  A walk never leaves a zero."""
    return np.insert(words, ends, np.uint64(0))


def _walk(words: np.ndarray, start: np.ndarray, size: int, walk: int) -> np.ndarray:
    """The sampled steps of one walk from each start, as one key; ``words`` has ends."""
    at, key = start.copy(), np.full(len(start), walk, np.uint64)
    for sampled, factor in _steps(size, walk):
        word = words[at]
        if sampled:
            key = mixed(key * np.uint64(0xD6E8FEB86659FD93) + word)
        word *= factor
        word >>= np.uint64(63)
        at += word.view(np.int64)
    return key


class Items:
    """Benchmark items prepared for the search; made on the driver, used in tasks."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = np.array(ids, np.int64)
        parts = list(slices(pc.utf8_lower(pa.array(texts, pa.large_string())), 1 << 62))
        words = find_words(parts[0], NOT_LETTERS) if parts else None
        self.words = words.hash if parts else np.zeros(0, np.uint64)
        self.sizes = np.bincount(words.text, minlength=len(ids)) if parts else np.zeros(0, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.runs = {}
        for size in RUNS:
            known = np.unique(shingles(words, size)[0]) if parts else self.words
            flags = np.zeros(1 << 20, bool)
            flags[(known >> np.uint64(44)).astype(np.int64)] = True
            self.runs[size] = known, flags
        walked = _with_ends(self.words, self.starts + self.sizes)
        self.groups, rest = [], np.flatnonzero(self.sizes >= MIN_WORDS)
        while len(rest):
            least = int(self.sizes[rest].min())
            most = max(least, int(least * SIZE_STEP))
            items = rest[self.sizes[rest] <= most]
            rest = rest[self.sizes[rest] > most]
            keys = [_walk(walked, self.starts[items] + items, least, w) for w in range(WALKS)]
            order = [np.argsort(k) for k in keys]
            self.groups.append(Group(least, most, items, [k[o] for k, o in zip(keys, order, strict=True)], order))

    def known_runs(self, words: Words, size: int) -> np.ndarray:
        """How many runs of ``size`` words before each word occur in any item."""
        known, flags = self.runs[size]
        runs, first = shingles(words, size)
        some = np.flatnonzero(flags[(runs >> np.uint64(44)).astype(np.int64)])
        if len(known):
            some = some[known[np.minimum(np.searchsorted(known, runs[some]), len(known) - 1)] == runs[some]]
        marks = np.zeros(len(words.hash) + 1, np.int64)
        marks[first[some] + 1] = 1
        return np.cumsum(marks)

    def edits(self, item: int, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edit distance of the item to any run of words from each start, and the run's length."""
        mine = self.words[self.starts[item] : self.starts[item] + self.sizes[item]]
        width = len(mine) + int(MAX_EDITS * len(mine))
        at = start[:, None] + np.arange(width)
        theirs = np.where(at < end[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
        columns = np.arange(width + 1)
        row = np.broadcast_to(columns, (len(start), width + 1)).copy()
        for k, word in enumerate(mine):
            new = row + 1
            new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (theirs != word))
            new[:, 0] = k + 1
            row = np.minimum.accumulate(new - columns, axis=1) + columns
        row = np.where(columns <= (end - start)[:, None], row, width + len(mine))
        length = row.argmin(axis=1)
        return row[np.arange(len(start)), length], length

    def likely_starts(self, words: Words) -> Iterator[np.ndarray]:
        """For each group, the windows that may match: an edit changes at most ``size`` runs."""
        known = {size: self.known_runs(words, size) for size in RUNS}
        for group in self.groups:
            reach = np.minimum(np.arange(len(words.hash)) + int((1 + MAX_EDITS) * group.most), len(words.hash))
            likely = np.ones(len(reach), bool)
            for size, runs in known.items():
                likely &= runs[reach] - runs[:-1] >= group.least - (size - 1) - size * int(MAX_EDITS * group.most)
            yield np.flatnonzero(likely)

    def likely_texts(self, texts: Texts) -> np.ndarray:
        """Texts with a window that may match."""
        words = find_words(texts, NOT_LETTERS)
        likely = np.zeros(len(texts.bounds) - 1, bool)
        for start in self.likely_starts(words):
            likely[words.text[start]] = True
        return np.flatnonzero(likely)

    def search(self, texts: Texts) -> list[tuple[np.ndarray, ...]]:
        """Leaks as arrays of text, item, edits, first and last word's bytes."""
        words = find_words(texts, NOT_LETTERS)
        text_end = np.searchsorted(words.text, np.arange(len(texts.bounds) - 1), "right")
        walked = _with_ends(words.hash, text_end)
        found = []
        for group, start in zip(self.groups, self.likely_starts(words), strict=True):
            end, pairs = text_end[words.text[start]], []
            for walk in range(WALKS if len(start) else 0):
                key = _walk(walked, start + words.text[start], group.least, walk)
                low, high = (np.searchsorted(group.keys[walk], key, side) for side in ("left", "right"))
                hit = np.flatnonzero(high > low)
                count = high[hit] - low[hit]
                which = np.repeat(low[hit] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                pairs.append(np.repeat(hit, count) * len(self.ids) + group.items[group.order[walk][which]])
            pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
            at, item = pairs // len(self.ids), pairs % len(self.ids)
            for k in np.unique(item):
                mine = at[item == k]
                for some in np.array_split(mine, len(mine) // 20_000 + 1):
                    edits, length = self.edits(k, words.hash, start[some], end[some])
                    ok = (edits <= int(MAX_EDITS * self.sizes[k])) & (length > 0)
                    first = start[some][ok]
                    last = first + length[ok] - 1
                    found.append((words.text[first], np.full(len(first), k), edits[ok], words.start[first], words.end[last]))
        return found


def _leaks(items: Items, texts: pa.Array) -> pa.Array:
    """For each text, every item found in it once, where it has the fewest edits.

    Few texts are likely to hold an item.  They are put together first, because a walk takes
    many steps, which cost about the same for one window as for thousands.
    """
    texts = pc.utf8_lower(texts)
    sizes, columns = np.zeros(len(texts), np.int64), [[], [], [], []]
    likely = np.concatenate([np.zeros(0, np.int64), *(part.first + items.likely_texts(part) for part in slices(texts))])
    for part in slices(texts.take(pa.array(likely))):
        found = items.search(part)
        if not found:
            continue
        text, item, edits, start, end = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((start, edits, item, text))
        text, item, edits, start, end = (c[order] for c in (text, item, edits, start, end))
        best = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])])) if len(text) else order
        for t, i, e, s, stop in zip(*(c[best].tolist() for c in (text, item, edits, start, end)), strict=True):
            chars = np.cumsum((part.data[part.bounds[t] : stop] & 0xC0) != 0x80)
            for column, value in zip(columns, (items.ids[i], e, chars[s - part.bounds[t]] - 1, chars[-1]), strict=True):
                column.append(int(value))
            sizes[likely[part.first + t]] += 1
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=LEAK.names)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def find_leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Add ``leaks``: an array of (item, edits, start, end) for benchmark items in the text.

    Words are compared without case and punctuation.  An item counts as found where the edit
    distance is at most a fifth of its words; ``start`` and ``end`` are code points of its best
    match.  Items under five words are too short to tell and are left out, as are items without
    an id.  Null or empty text has no leaks.  Items are searched in blocks of 20,000.
    """
    items = benchmark.where(F.col(quoted(item)).isNotNull()).select(F.col(quoted(item)).alias("id"), F.col(quoted(text)).alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        rows = sorted(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect(), key=lambda r: (r["id"], r["text"] or ""))
        held = docs.sparkSession.sparkContext.broadcast((tuple(r["id"] for r in rows), tuple(r["text"] for r in rows)))
        found.append(_search(held)(F.col(quoted(text))))
    return replacing(docs, leaks=F.concat(*found) if found else F.array().cast(ArrayType(LEAK)))


@lru_cache(maxsize=1)
def _prepared(ids: tuple[int, ...], texts: tuple[str | None, ...]) -> Items:
    """One set of items for all tasks of a Python worker."""
    return Items(list(ids), list(texts))


def _search(held):
    ready: list[Items] = []

    @F.arrow_udf(ArrayType(LEAK))
    def search(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(_prepared(*held.value))
        return _leaks(ready[0], texts)

    return search
