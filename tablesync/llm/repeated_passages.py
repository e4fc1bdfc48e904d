"""Passages that repeat earlier documents, found by factoring each document against all others.

Documents are cut into reference blocks, and the index tells which document held a block
first.  A document's factors are its longest runs of blocks that an earlier document holds.
Where a block ends depends on nothing but the words around it, so a long copied passage is
cut alike everywhere and its blocks match whole.  Only at a factor's ends, where one document
goes on differently, are blocks cut differently; there windows are looked up one by one.

A window is ``WINDOW`` consecutive words.  Each window is marked by the run of ``GRAM`` words in
it that has the smallest hash, and a block is a longest run of windows with the same mark.
Windows of equal words have equal marks, so those marks that a single document holds need no
further search.  Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tablesync.llm.tables import replacing, staged
from tablesync.llm.words import Words, find_words, mixed, slices, span_hashes

WINDOW = 13
GRAM = 5
HOT_MARKS = 10_000  # at most so many marks are spread over several tasks
SALTS = 64
SPAN = "array<struct<start:int,count:int,windows:int>>"
CLEANED = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])


def _marks(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of n windows the place of its mark, and the hash of the run of words at each place."""
    grams = words.hash[: n + WINDOW - GRAM].copy()
    for k in range(1, GRAM):
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams += words.hash[k : k + len(grams)]
    grams = mixed(grams)

    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] <= grams[a], b, a)

    at, covered, runs = np.arange(len(grams)), 1, WINDOW - GRAM + 1
    while 2 * covered <= runs:
        at, covered = least(at[: len(at) - covered], at[covered:]), 2 * covered
    return least(at[:n], at[runs - covered :][:n]), grams


def _blocks(words: Words) -> tuple[np.ndarray, ...]:
    """First window and number of windows of each block, and the hashes of its mark and words."""
    n = len(words.hash) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, grams = _marks(words, n)
    whole = words.text[:n] == words.text[WINDOW - 1 :]
    at = np.where(whole, at, -1)
    edges = np.flatnonzero(np.diff(at, prepend=-2, append=-2))
    start, count = edges[:-1], np.diff(edges)
    start, count = start[at[start] >= 0], count[at[start] >= 0]
    return start, count, grams[at[start]], span_hashes(words.hash, start, start + count - 1 + WINDOW)


def _first_words(words: Words, texts: int) -> np.ndarray:
    return np.searchsorted(words.text, np.arange(texts + 1))


def _find_blocks(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part)
                start, count, mark, block = _blocks(words)
                owner = words.text[start] if len(start) else start
                start = start - _first_words(words, len(part.bounds) - 1)[owner]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner + part.first)),
                        pa.array(start.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(mark.view(np.int64)),
                        pa.array(block.view(np.int64)),
                    ],
                    names=["doc", "start", "count", "mark", "block"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInArrow(find, f"doc {kind}, start int, count int, mark long, block long")


def _hash_windows(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every window of the given blocks (doc, start, count, block): (block, place, window, doc)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = find_words(part)
                wanted = batch.column(2).slice(part.first, len(part.bounds) - 1)
                fields = wanted.flatten().flatten()
                start, count, block = (f.to_numpy(zero_copy_only=False) for f in fields)
                owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                first = np.repeat(start + _first_words(words, len(wanted))[owner], count) + place
                hashes = span_hashes(words.hash, first, first + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(block, count)),
                        pa.array(place.astype(np.int32)),
                        pa.array(hashes.view(np.int64)),
                        batch.column(0).take(pa.array(np.repeat(owner, count) + part.first)),
                    ],
                    names=["block", "place", "window", "doc"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = blocks.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "block")).alias("blocks"))
    held = docs.select("doc_id", "text").join(listed, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "blocks")
    return held.mapInArrow(find, f"block long, place int, window long, doc {kind}")


def _join_marks(blocks: DataFrame, shared: DataFrame) -> DataFrame:
    """Add to each block with a shared mark its ``first`` document and whether it is ``split``.

    A run of common words may mark a good part of all blocks.  Marks with more than their
    10,000th part of the shared blocks, so 10,000 at most, are dealt to several tasks.
    """
    least = (shared.agg(F.sum("n")).first()[0] or 0) // HOT_MARKS + 1
    hot = F.broadcast(shared.where(F.col("n") >= least).select("mark", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc", "start"), F.lit(SALTS)).cast("int")).otherwise(F.lit(0))
    salts = F.when(F.col("n") >= least, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = blocks.join(hot, "mark", "left").withColumn("salt", salt).drop("hot")
    return dealt.join(shared.select("mark", "first", "split", F.explode(salts).alias("salt")), ["mark", "salt"]).drop("salt")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Windows whose words an earlier document also holds: (doc, start, count, windows).

    ``windows`` has a bit for each of the ``count`` windows from word ``start`` on.
    """
    blocks = _find_blocks(docs)
    marks = blocks.groupBy("mark").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("block") != F.max("block")).alias("split"), F.count("*").alias("n")
    )
    shared = staged(marks.where("first < last").select("mark", "first", "split", "n"), "shared-marks")
    found = staged(_join_marks(blocks, shared).where("split or doc > first"), "shared-blocks")
    every = F.expr("cast(shiftleft(1L, count) - 1 as int)")
    whole = found.where("not split").select("doc", "start", "count", every.alias("windows"))

    split = found.where("split").select("doc", "start", "count", "block")
    firsts = staged(split.groupBy("block").agg(F.min(F.struct("doc", "start", "count")).alias("f")).select("block", "f.*"), "first-blocks")
    windows = staged(_hash_windows(docs, firsts), "windows")
    least = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeated = windows.join(least.select("window", "first"), "window").where("doc > first")
    bits = repeated.groupBy("block").agg(F.expr("bit_or(shiftleft(1, place))").alias("windows"))
    known = firsts.select("block", F.col("doc").alias("first")).join(bits, "block", "left")
    ends = split.join(known, "block").where("doc > first or windows is not null")
    ends = ends.select("doc", "start", "count", F.when(F.col("doc") > F.col("first"), every).otherwise(F.col("windows")).alias("windows"))
    return whole.unionByName(ends)


@F.arrow_udf(CLEANED)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    totals, removed, kept = [], [], []
    for part in slices(texts):
        n = len(part.bounds) - 1
        words = find_words(part)
        listed = spans.slice(part.first, n)
        start, _, windows = (f.to_numpy(zero_copy_only=False) for f in listed.flatten().flatten())
        owner = np.repeat(np.arange(n), listed.value_lengths().to_numpy(zero_copy_only=False))
        start = start + _first_words(words, n)[owner]
        depth = np.zeros(len(words.text) + 1, np.int64)
        for place in range(WINDOW - GRAM + 1):
            at = start[(windows >> place) & 1 == 1] + place
            np.add.at(depth, at, 1)
            np.subtract.at(depth, at + WINDOW, 1)
        gone = np.cumsum(depth[:-1]) > 0
        totals.append(np.bincount(words.text, minlength=n))
        removed.append(np.bincount(words.text[gone], minlength=n))

        # A kept word stays with the separator after it, unless it is its text's last one.
        first, end, text = words.start[~gone], words.end[~gone], words.text[~gone]
        followed = np.append(text[1:] == text[:-1], False)[: len(text)]
        data = part.data.copy()
        data[end[followed]] = 0x20
        edge = np.zeros(len(data) + 1, np.int8)
        edge[first] += 1
        np.subtract.at(edge, end + followed, 1)
        inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
        bounds = np.concatenate([[0], np.cumsum(inside)])[part.bounds]
        kept.append(pa.LargeStringArray.from_buffers(n, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string()))
    columns = [pa.array(np.concatenate(c or [np.zeros(0)]).astype(np.int64)) for c in (totals, removed)]
    return pa.StructArray.from_arrays([*columns, pa.concat_arrays(kept) if kept else pa.array([], pa.string())], names=CLEANED.names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text the words of every window that a document with a smaller
    ``doc_id`` also holds.

    Adds ``cleaned``: the number of words, how many were removed, and the kept words joined by
    one space.  Windows are judged on the texts as given.  Null texts have no words; texts of
    fewer than ``WINDOW`` words stay whole, as do those without a ``doc_id``.  A passage that
    repeats within one document only also stays.  ``doc_id`` should name one text; rows that
    repeat it with the same text don't count as copies of each other.  Other columns stay.
    """
    spans = find_repeats(docs).groupBy("doc").agg(F.collect_list(F.struct("start", "count", "windows")).alias("_spans"))
    listed = docs.join(spans.withColumnRenamed("doc", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    cleaned = _without(F.col("text"), F.coalesce("_spans", F.array().cast(SPAN)))
    return replacing(listed, cleaned=cleaned).drop("_spans", "_doc")
