"""Spelling variants: words that differ by one letter from a much more frequent one.

Near words are found by comparing every word with the sorted vocabulary.  Sorted neighbours
share prefixes, so the edit-distance row of a shared prefix is worked out once for all words
that begin with it, and a range of words is skipped once its shared prefix is more than one
edit away.  Two near words have at least half of the shorter one in common, either at the
beginning or at the end, so each word is compared only with those that begin like it, in the
vocabulary, and with those that end like it, in the vocabulary of reversed words.

Both sorted lists are cut into blocks of about ``BLOCK_WORDS``.  Where words that begin alike
fill several blocks, a word also visits those of them whose shared prefix is within one edit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import staged
from tablesync.llm.words import span_hashes

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_WORDS = 20_000
WORDS_AT_ONCE = 2_000  # a word may have a hundred open ranges, which bounds what a task holds
MIN_LENGTH = 7
MIN_COUNT = 2
FREQUENT = 10  # how many times as frequent a word's form must be
LAST = chr(0x10FFFF)


def letter_runs(text: str | Column) -> Column:
    """All longest runs of Latin letters, with A to Z lower-cased; null has none."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    lowered = F.transform(runs, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, CAPITALS, CAPITALS.lower())))
    return F.coalesce(lowered, F.array().cast("array<string>"))


class SortedWords:
    """Sorted texts as code points, with the length of the prefix that each shares with the one before."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.length = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.length) - self.length
        self.shared = np.zeros(len(texts), np.int64)
        at, depth = np.arange(1, len(texts)), 0
        while len(at):
            at = at[(self.length[at] > depth) & (self.length[at - 1] > depth)]
            at = at[self.codes[self.start[at] + depth] == self.codes[self.start[at - 1] + depth]]
            self.shared[at] += 1
            depth += 1
        self.shared[:1] = -1
        self.by_shared = np.argsort(self.shared, kind="stable")
        self.levels = self.shared[self.by_shared]

    def branches(self, depth: int) -> np.ndarray:
        """Places where a word first differs from the one before after ``depth`` code points."""
        return self.by_shared[np.searchsorted(self.levels, depth) : np.searchsorted(self.levels, depth, "right")]

    def code(self, word: np.ndarray, place: int) -> np.ndarray:
        return self.codes[self.start[word] + np.minimum(place, self.length[word] - 1)]

    def near(self) -> tuple[np.ndarray, ...]:
        """Pairs of words one edit apart that share the first (length - 1) // 2 code points of
        the first of them: both words, and the length of their common prefix."""
        words = np.arange(len(self.length))
        parts = [self._near_to(words[k : k + WORDS_AT_ONCE]) for k in range(0, max(len(words), 1), WORDS_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _near_to(self, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Those pairs whose first word is one of ``words``.

        These words go through the list together.  An open range has a word, the bounds of the
        words that share ``depth`` code points, the distances of this prefix to the word's
        prefixes of depth - 1, depth and depth + 1, and where the two first differ.
        """
        begin = (self.length[words] - 1) // 2
        found = []
        word = low = high = differ = np.zeros(0, np.int64)
        cells = [np.zeros(0, np.int8)] * 3
        last = int(begin.max(initial=-1))
        depth = int(begin.min(initial=max(last, 0)))
        while depth <= last or len(word):
            new = words[begin == depth]
            if len(new):
                edges = np.append(np.flatnonzero(self.shared < depth), len(self.length))
                group = np.searchsorted(edges, new, "right")
                word, low, high = np.append(word, new), np.append(low, edges[group - 1]), np.append(high, edges[group])
                differ = np.append(differ, np.full(len(new), -1))
                fresh = (1 if depth else 2, 0, 1)
                cells = [np.append(c, np.full(len(new), f, np.int8)) for c, f in zip(cells, fresh, strict=True)]

            # Split every range by its next code point.
            branches = self.branches(depth)
            first = np.searchsorted(branches, low, "right")
            parts = np.searchsorted(branches, high) - first + 1
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            word, high, differ, top = (np.repeat(a, parts) for a in (word, high, differ, low))
            cells = [np.repeat(c, parts) for c in cells]
            at = np.repeat(first, parts) + place
            padded = np.append(branches, len(self.length))
            low = np.where(place == 0, top, padded[at - 1])
            high = np.minimum(padded[at], high)

            ended = self.length[low] == depth
            size = self.length[word]
            if ended.any():
                cell = size - depth + 1
                near = ended & (cell >= 0) & (cell <= 2)
                near[near] = np.choose(cell[near], [c[near] for c in cells]) == 1
                common = np.where(differ < 0, np.minimum(size, depth), differ)
                found.append((word[near], low[near], common[near]))

            code = self.code(low, depth)
            here = self.code(word, depth)
            differ = np.where((differ < 0) & ((code != here) | (size <= depth)), depth, differ)
            a = np.minimum(cells[0] + (code != self.code(word, max(depth - 1, 0))), cells[1] + 1)
            a[size < depth] = 2
            b = np.minimum(np.minimum(cells[1] + (code != here), cells[2] + 1), a + 1)
            b[size < depth + 1] = 2
            c = np.minimum(cells[2] + (code != self.code(word, depth + 1)), b + 1)
            c[size < depth + 2] = 2
            kept = ~ended & (np.minimum(np.minimum(a, b), c) <= 1)
            word, low, high, differ = word[kept], low[kept], high[kept], differ[kept]
            cells = [np.minimum(x[kept], 2).astype(np.int8) for x in (a, b, c)]
            depth += 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _may_begin(word: str, prefix: str) -> bool:
    """Whether one edit at most turns ``word`` into a word with this prefix."""
    k = len(commonprefix([word, prefix]))
    if k == len(prefix):
        return True
    after = word[k + 1 :]
    return after.startswith(prefix[k + 1 :]) or after.startswith(prefix[k:]) or word[k:].startswith(prefix[k + 1 :])


def _visits(listed: DataFrame, bounds: list) -> DataFrame:
    """Words that must be compared with other blocks than their own."""
    sides = {}
    for side in (0, 1):
        rows = [row for row in bounds if row["side"] == side]
        sides[side] = [row["low"] for row in rows], [row["high"] for row in rows], [row["block"] for row in rows]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, blocks = [], []
            columns = (batch.column(name).to_pylist() for name in ("side", "text", "block"))
            for row, (side, text, own) in enumerate(zip(*columns, strict=True)):
                lows, highs, numbers = sides[side]
                begin = text[: (len(text) - 1) // 2]
                for k in range(bisect_left(highs, begin), bisect_right(lows, begin + LAST)):
                    if numbers[k] != own and _may_begin(text, commonprefix([lows[k], highs[k]])):
                        rows.append(row)
                        blocks.append(numbers[k])
            moved = batch.take(pa.array(rows, pa.int64()))
            at = moved.schema.get_field_index("block")
            yield moved.set_column(at, "block", pa.array(blocks, pa.int32()))

    return listed.mapInArrow(visit, listed.schema)


def _near_in_block(block: pa.Table) -> pa.Table:
    """For each word and visitor: how many words of the block are near, and the most frequent."""
    parts = []
    for side in (0, 1):
        part = block.filter(pc.equal(block["side"], side)).sort_by("text")
        words = SortedWords(part["text"].to_pylist())
        one, other, common = words.near()
        half = np.minimum(words.length[one], words.length[other]) // 2
        if side:  # pairs that also begin alike are found in the other list
            ends = words.start + words.length
            same = span_hashes(words.codes, ends[one] - half, ends[one]) == span_hashes(words.codes, ends[other] - half, ends[other])
            good = ~same
        else:
            good = common >= half
        good &= part["own"].to_numpy()[other]
        one, other = one[good], other[good]
        rank = np.empty(len(part), np.int64)
        rank[pc.sort_indices(part["word"]).to_numpy()] = np.arange(len(part))
        n = part["n"].to_numpy()
        order = np.lexsort((rank[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.diff(one, prepend=-1))
        counts = np.diff(np.append(first, len(one)))
        parts.append(
            pa.table({
                "word": part["word"].take(pa.array(one[first])),
                "n_near": pa.array(counts.astype(np.int64)),
                "near": part["word"].take(pa.array(other[first])),
                "near_n": part["n"].take(pa.array(other[first])),
            })
        )
    return pa.concat_tables(parts)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with near words in ``vocabulary`` (word, n; distinct words): how many
    there are, and the most frequent of them; of equals the first in code-point order."""
    sides = vocabulary.select(F.lit(0).alias("side"), F.col("word").alias("text"), "word", "n").union(
        vocabulary.select(F.lit(1), F.reverse("word"), "word", "n")
    )
    blocks = max(1, -(-2 * vocabulary.count() // BLOCK_WORDS))
    listed = sides.repartitionByRange(blocks, "side", "text").withColumn("block", F.spark_partition_id())
    listed = staged(listed, "sorted-words")
    # One row for each side of a block reaches the driver: two words in 20,000.
    bounds = listed.groupBy("side", "block").agg(F.min("text").alias("low"), F.max("text").alias("high")).orderBy("side", "low").collect()
    compared = listed.withColumn("own", F.lit(True)).union(_visits(listed, bounds).withColumn("own", F.lit(False)))
    found = compared.groupBy("block").applyInArrow(_near_in_block, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    totals = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return totals.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.  A form is ``FREQUENT`` times as frequent as its
    word, so chains are short and have an end; every step doubles the distance covered."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = staged(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame) -> DataFrame:
    """Group the words of ``words`` (one row for each occurrence, in column ``word``).

    Returns each word of at least ``MIN_LENGTH`` code points and ``MIN_COUNT`` occurrences with
    its number of occurrences ``n`` and near words ``n_near``; its ``form``, the most frequent
    near word, if that is ``FREQUENT`` times as frequent, and the form's count ``form_n``; and
    the ``root``, where following the forms ends, which is the word itself if it has none.
    Null and shorter words don't count.  An empty table gives an empty one.
    """
    counted = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = staged(counted.where(F.col("n") >= MIN_COUNT), "vocabulary")
    judged = vocabulary.join(near_words(vocabulary), "word", "left")
    frequent = F.col("near_n") >= FREQUENT * F.col("n")
    judged = staged(
        judged.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("near")).alias("form"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        ),
        "judged-words",
    )
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
