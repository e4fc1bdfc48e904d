"""Token ids of a corpus in compact binary files, in ascending order of document keys.

A file holds the ids of some documents in blocks of 1,024.  From a block's ids its minimum is
subtracted; the rest is packed in as many bits as 97 in 100 ids need, and the others are kept
in a list of exceptions.  An index tells where each block starts.  Files are binary values of
a Parquet table, so that Spark writes and reads them on any storage.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W
from tokenizers import Tokenizer

from tablesync.llm.bpe import ragged
from tablesync.llm.tables import quoted, staged

BLOCK = 1024
PERCENTILE = 97
END_ID = 1
FILE_ROWS = 2_000  # documents in a file at most
CACHED_PIECES = 1_000_000
SIGNS = string.punctuation.replace("'", "")  # an apostrophe may begin a piece of letters


def pack(ids: np.ndarray) -> bytes:
    """One file: counts, then the index, widths and minima of blocks, their bits, exceptions."""
    n = len(ids)
    blocks = np.zeros((-(-n // BLOCK), BLOCK), np.int64)
    blocks.ravel()[:n] = ids
    blocks.ravel()[n:] = ids[-1:]
    low = blocks.min(axis=1)
    rest = (blocks - low[:, None]).astype(np.uint32)
    usual = np.partition(rest, BLOCK * PERCENTILE // 100 - 1, axis=1)[:, BLOCK * PERCENTILE // 100 - 1]
    width = np.ceil(np.log2(usual + 1.0)).astype(np.uint8)
    odd = np.flatnonzero(rest.ravel() >> np.repeat(width, BLOCK).astype(np.uint32))
    starts = np.cumsum(width.astype(np.int64) * (BLOCK // 8)) - width.astype(np.int64) * (BLOCK // 8)
    bits = np.zeros(int(width.astype(np.int64).sum()) * (BLOCK // 8), np.uint8)
    for w in np.unique(width[width > 0]):
        some = np.flatnonzero(width == w)
        planes = np.stack([np.packbits(((rest[some] >> np.uint32(k)) & np.uint32(1)).astype(np.uint8), axis=1) for k in range(w)], axis=1)
        bits[(starts[some][:, None] + np.arange(int(w) * (BLOCK // 8))).ravel()] = planes.ravel()
    head = np.array([n, len(odd)], np.int64)
    return b"".join(x.tobytes() for x in (head, starts, width, low.astype(np.uint32), bits, odd.astype(np.uint32), rest.ravel()[odd]))


def unpack(file: bytes) -> np.ndarray:
    n, exceptions = np.frombuffer(file, np.int64, 2)
    blocks, at = -(-int(n) // BLOCK), 16
    parts = []
    for kind in (np.int64, np.uint8, np.uint32):
        parts.append(np.frombuffer(file, kind, blocks, at))
        at += parts[-1].nbytes
    starts, width, low = parts
    size = int(width.astype(np.int64).sum()) * (BLOCK // 8)
    bits = np.frombuffer(file, np.uint8, size, at)
    odd, values = np.frombuffer(file, np.uint32, 2 * int(exceptions), at + size).reshape(2, -1)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        some = np.flatnonzero(width == w)
        planes = bits[(starts[some][:, None] + np.arange(int(w) * (BLOCK // 8))).ravel()].reshape(len(some), int(w), BLOCK // 8)
        total = np.zeros((len(some), BLOCK), np.uint32)
        for k in range(int(w)):
            total |= np.unpackbits(planes[:, k], axis=1).astype(np.uint32) << np.uint32(k)
        out[some] = total
    out.ravel()[odd] = values
    return (out + low[:, None]).ravel()[:n]


class WordEncoder:
    """Encodes texts with a tokenizer that splits them at white space and keeps none of it.

    The tokenizer drops case, and takes letters and signs apart.  So most words are a piece of
    letters and perhaps one of signs; each distinct piece is encoded once and remembered.
    Other words, such as those with digits, are one piece here.  Arrow splits the texts,
    numbers the distinct words and cuts them into pieces; only new pieces go to the tokenizer.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.pieces: dict[str, int] = {"": 0}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for pieces that the tokenizer doesn't split; many go to it as one text."""
        found = self._ids([" ".join(pieces[k : k + 500]) for k in range(0, len(pieces), 500)])
        flat = np.concatenate([np.zeros(0, np.int32), *(np.array(ids, np.int32) for ids in found)])
        sizes = np.diff(np.flatnonzero(self.ends_piece[flat]), prepend=-1)
        return (flat, sizes) if len(sizes) == len(pieces) else self._ids_of_words(pieces)

    def _ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._ids(words)
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    def _places(self, pieces: pa.StringArray, whole: bool) -> np.ndarray:
        """Numbers of the pieces, new ones learnt; ``whole`` if the tokenizer doesn't split them."""
        numbered = pieces.dictionary_encode()
        distinct, known = numbered.dictionary.to_pylist(), self.pieces
        new = [piece for piece in distinct if piece not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            ids, sizes = self._ids_of_pieces(new) if whole else self._ids_of_words(new)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids)
        return np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[numbered.indices.to_numpy()]

    def _cut(self, words: pa.StringArray) -> np.ndarray:
        """Numbers of each word's two pieces; 0 is the empty one."""
        letters = pc.utf8_rtrim(words, characters=SIGNS)
        # In lower case, this letter becomes two signs, of which one is no letter.
        plain = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring(letters, "\u0130"))
        signed = pc.and_(plain, pc.less(pc.binary_length(letters), pc.binary_length(words)))
        plain, signed = (x.to_numpy(zero_copy_only=False) for x in (plain, signed))
        found = np.zeros((len(words), 2), np.int64)
        found[plain, 0] = self._places(pc.ascii_lower(letters.filter(plain)), True)
        found[~plain, 0] = self._places(words.filter(~plain), False)
        lengths = pc.utf8_length(letters.filter(signed)).to_pylist()
        signs = [word[n:] for word, n in zip(words.filter(signed).to_pylist(), lengths, strict=True)]
        found[signed, 1] = self._places(pa.array(signs, pa.string()), True)
        return found

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end id after each text, and the number of ids of each text."""
        if len(self.pieces) > CACHED_PIECES:
            self.forget()
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        used = self._cut(numbered.dictionary)[numbered.indices.to_numpy()].ravel()
        sizes = self.sizes[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])[2 * np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]
        ids = self.ids[ragged(self.starts[used], sizes)]
        return np.insert(ids, ends[1:], END_ID), np.diff(ends) + 1


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that known words stay known."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer)


def write_files(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending order of key, each followed by an end id.

    Returns the files: ``range`` and ``part`` give their order, ``keys`` and ``sizes`` their
    documents, ``start`` the number of ids in all files before.  Null keys come first; rows of
    equal keys are ordered by a hash of their texts, so any number of them can be spread over
    ranges.  Null text counts as empty.  Spark deals the ranges, as many as the session has
    shuffle partitions or fewer where they are small.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        held = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(quoted(key)).cast("long").alias("key"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    docs = docs.withColumn("tie", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = before = 0
        for batch in batches:
            for start in range(0, len(batch), FILE_ROWS):
                some = batch.slice(start, FILE_ROWS)
                ids, sizes = _encoder(held.value).encode(some.column("text"))
                columns = [[TaskContext.get().partitionId()], [part], [before], [len(ids)], [some.column("key")], [sizes], [pack(ids)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FILES, strict=True)], schema=FILES)
                part, before = part + 1, before + len(ids)

    ordered = docs.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    files = staged(ordered.mapInArrow(write, "range int, part long, within long, n long, keys array<bigint>, sizes array<bigint>, file binary"), "token-files")
    totals = files.groupBy("range").agg(F.sum("n").alias("total"))
    before = totals.select("range", (F.sum("total").over(W.orderBy("range")) - F.col("total")).alias("before"))
    # One row for each range, that is for each task.
    return files.join(F.broadcast(before), "range").withColumn("start", F.col("before") + F.col("within")).drop("before", "within")


FILES = pa.schema([("range", pa.int32()), ("part", pa.int64()), ("within", pa.int64()), ("n", pa.int64()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("file", pa.binary())])


def read_files(files: DataFrame) -> DataFrame:
    """The documents of token files: (doc_id, start, n_tokens, ids_crc32), start counted over all files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = unpack(row["file"]).astype("<u4"), np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(row["keys"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("start", "keys", "sizes", "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
