"""Byte-level BPE encoding and decoding with a rank file.

A text is cut into pieces by the vocabulary's split pattern.  The distinct pieces of a
batch become rows of padded matrices of token ids, one matrix for each range of lengths.
In every round each row merges its leftmost pair of lowest rank; pair ranks come from a
hash table, and rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

# The split pattern of the rank files, with \s spelled out as Unicode's white space.
_SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
NONE = np.int32(2**31 - 1)
SLICE_CHARS = 4_000_000
LONG = 128  # pieces of more bytes are merged one by one with a heap


class Vocabulary:
    """Token ids, their bytes, and a hash table from pairs of ids to the merged id."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.sizes = np.array([len(t) for t in tokens])
        pairs = {
            (ranks[token[:k]] << 32) | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.shift = np.uint64(64 - max(4, len(pairs).bit_length() + 2))
        self.keys = np.full((1 << (64 - int(self.shift))) + 1, 2**64 - 1, np.uint64)
        self.merged = np.full(len(self.keys), NONE, np.int32)
        self.probes, slot = 0, self._slot(keys)
        while len(keys):
            free = self.keys[slot] == 2**64 - 1
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            put = first[free[first]]
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) % len(self.keys)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or NONE; a negative id is padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.merged[slot], NONE)
        open_ = np.flatnonzero((held != keys) & (held != 2**64 - 1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (held != 2**64 - 1)]
        return out

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        ids, after = self.byte[piece].tolist(), list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        ranks = self.pair_ranks(self.byte[piece[:-1]], self.byte[piece[1:]]).tolist()
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank != NONE]
        ranks.append(int(NONE))
        heapq.heapify(heap)

        def renew(at: int) -> None:
            end = after[at]
            ranks[at] = int(self.pair_ranks(np.array([ids[at]]), np.array([ids[end]]))[0]) if end < len(ids) else int(NONE)
            if ranks[at] != NONE:
                heapq.heappush(heap, (ranks[at], at))

        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[gone], after[at] = rank, -1, -1, after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            renew(at)
            if before[at] >= 0:
                renew(before[at])
        return np.array([i for i in ids if i >= 0], np.int32)

    def _merge_rows(self, rows: np.ndarray, out: np.ndarray) -> None:
        """Merge every row of ids, padded with -1, and leave the result in ``out``."""
        ranks = self.pair_ranks(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        index = np.arange(len(rows))
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = least == NONE
            out[index[done], : rows.shape[1]] = rows[done]
            if done.all():
                return
            rows, ranks, index, at, least = rows[~done], ranks[~done], index[~done], at[~done], least[~done]
            n, width = rows.shape
            each = np.arange(n)
            rows[each, at] = least
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            rows = rows[keep].reshape(n, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
            for near in (at - 1, at):
                ok = (near >= 0) & (near < width - 2)
                ranks[each[ok], near[ok]] = self.pair_ranks(rows[each[ok], near[ok]], rows[each[ok], near[ok] + 1])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces one after another, and the number of ids of each."""
        raw = pa.array(pieces, pa.large_string())
        bounds = np.frombuffer(raw.buffers()[1], np.int64)[: len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        size = np.diff(bounds)
        counts = np.zeros(len(size), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for high in (2, 4, 6, 8, 11, 16, 24, 40, 72, LONG):
            chosen = np.flatnonzero((size > low) & (size <= high))
            low = high
            for some in np.array_split(chosen, len(chosen) * high // 1_000_000 + 1):
                at = bounds[some][:, None] + np.arange(high)
                inside = np.arange(high) < size[some][:, None]
                rows = np.where(inside, self.byte[data[np.minimum(at, len(data) - 1)]] if len(some) else 0, -1).astype(np.int32)
                out = np.full_like(rows, -1)
                if len(some):
                    self._merge_rows(rows, out)
                counts[some] = (out >= 0).sum(axis=1)
                parts.append((some, out[out >= 0]))
        for k in np.flatnonzero(size > LONG):
            ids = self._merge_long(data[bounds[k] : bounds[k + 1]])
            counts[k] = len(ids)
            parts.append((np.array([k]), ids))
        starts = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.int32)
        for some, ids in parts:
            flat[ragged(starts[some], counts[some])] = ids
        return flat, counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        ids, counts, code, pieces, piece_counts, held = [], [], {}, [], [], 0

        def flush() -> None:
            flat, sizes = self.encode_pieces(list(code))
            used = np.fromiter((code[p] for p in pieces), np.int64, len(pieces))
            starts = np.cumsum(sizes) - sizes
            ids.append(flat[ragged(starts[used], sizes[used])])
            ends = np.concatenate([[0], np.cumsum(sizes[used])])[np.cumsum([0, *piece_counts])]
            counts.append(np.diff(ends))

        for text in texts:
            text = text.as_py()
            found = PATTERN.findall(text)
            for piece in found:
                if piece not in code:
                    code[piece] = len(code)
            pieces += found
            piece_counts.append(len(found))
            held += len(text)
            if held >= SLICE_CHARS:
                flush()
                code, pieces, piece_counts, held = {}, [], [], 0
        if piece_counts:
            flush()
        total = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(total, np.concatenate([np.zeros(0, np.int32), *ids]))

    def decode_one(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        return self.bytes[ragged(self.ends[ids] - sizes, sizes)].tobytes()

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; null stays null."""
        return pa.array([self.decode_one(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.binary())


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class Codec:
    """``encode`` and ``decode`` columns with one rank file, which the driver reads and
    sends to the executors once (about 1 MB)."""

    def __init__(self, spark: SparkSession, name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        def vocabulary() -> Vocabulary:
            return _vocabulary(ranks.value)

        self.vocabulary = vocabulary  # for use in tasks

        @F.arrow_udf(ArrayType(IntegerType()))
        def encoded(texts: pa.Array) -> pa.Array:
            return vocabulary().encode(texts)

        @F.arrow_udf(BinaryType())
        def decoded(ids: pa.Array) -> pa.Array:
            return vocabulary().decode(ids)

        # Spark computes a nondeterministic column once, however often it is used.
        self._encode, self._decode = encoded.asNondeterministic(), decoded

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, without special tokens; null text gives no ids."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes of a list of ids."""
        return self._decode(ids)
