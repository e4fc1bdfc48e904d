"""A manifest that proves which rows a dataset holds: hash trees with a witness for every row.

Every row is a leaf.  The rows of one part of the dataset, in order of their keys, form a tree
in which each run of ``FANOUT`` neighbours is hashed to one node, and the parts' top nodes form
a last tree with the dataset's root.  A row's witness holds its siblings on the way to the
root, so the row can be checked against the root alone.

Leaves are appended in order to a tree that keeps only its open runs.  A leaf's witness starts
when its run is complete and is extended each time that a run further up is.  Blocks of
``FANOUT ** BLOCK_LEVELS`` leaves are built apart from each other on the cluster, and their top
nodes are appended to the next tree in the same way.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tablesync.llm.tables import quoted, staged

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS
PATH = "array<struct<left:string,right:string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values as text, each with its length in bytes; null is a bare ``-``."""

    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


class OpenTree:
    """A tree of which only the open runs are kept, with the witnesses of its first nodes."""

    def __init__(self, levels: int):
        self.runs = [[] for _ in range(levels + 1)]  # nodes as (digest, the first nodes below it)
        self.paths: list[list[dict]] = []

    def append(self, digest: str) -> None:
        self.paths.append([])
        self._add(0, digest, range(len(self.paths) - 1, len(self.paths)))

    def _add(self, level: int, digest: str, below: range) -> None:
        self.runs[level].append((digest, below))
        if len(self.runs[level]) == FANOUT and level + 1 < len(self.runs):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for k, (_, below) in enumerate(run):
            siblings = {"left": "".join(digests[:k]), "right": "".join(digests[k + 1 :])}
            for node in below:
                self.paths[node].append(siblings)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete the last run of every level and return the top node."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._complete(level)
        return self.runs[-1][0][0]


def _levels(size: int) -> int:
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def _build(block: pa.Table) -> tuple[pa.Table, OpenTree, str]:
    block = block.sort_by("place")
    tree = OpenTree(_levels(block["size"][0].as_py()))
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return block, tree, tree.close()


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as nodes of the next tree."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        size = -(-block["size"][0].as_py() // BLOCK)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [_build(block)[2]]})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(top, "tree string, place long, size long, digest string")


def _witnessed(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add each node's witness: its path within its block, then the path of the block's top in
    ``above`` (tree, place, path, top)."""
    kept = [f for f in nodes.schema if f.name not in ("path", "top")]

    def attach(block: pa.Table, up: pa.Table) -> pa.Table:
        if not len(block):
            return empty
        block, tree, _ = _build(block)
        higher, top = up["path"][0].as_py(), up["top"][0].as_py()
        paths = pa.array([path + higher for path in tree.paths], _PATH)
        return block.select([f.name for f in kept]).append_column("path", paths).append_column("top", pa.array([top] * len(block), pa.string()))

    schema = ", ".join([*(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in kept), f"path {PATH}", "top string"])
    empty = nodes.sparkSession.createDataFrame([], schema).toArrow()
    left, right = nodes.groupBy("tree", _block()), above.groupBy("tree", F.col("place").alias("block"))
    return left.cogroup(right).applyInArrow(attach, schema)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, then the top nodes of their blocks, and so on up to one for each tree."""
    steps = [nodes]
    while len(steps) == 1 or (steps[-1].agg(F.max("size")).first()[0] or 0) > 1:
        steps.append(staged(_tops(steps[-1]), "tree-nodes"))
    return steps


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 in its tree by ``order``, and ``size``, the tree's rows.

    Rows are sorted by ranges, so a tree of any size is spread over many tasks; only the counts
    of each range are summed up.
    """
    by = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered = staged(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("_row", 33).alias("_part")
    counts = ordered.groupBy(tree, part).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = W.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    starts = counts.select(F.col(tree).alias("_tree"), "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"))
    joined = ordered.withColumn("_in", part).join(starts, (F.col(tree) == F.col("_tree")) & (F.col("_in") == F.col("_part")))
    return joined.select(*rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")


def build(rows: DataFrame, part: str, key: str, digest: str, keep: list[str] | None = None) -> DataFrame:
    """The manifest of ``rows``: key, ``leaf``, ``subroot`` of its part, ``root``, ``path``.

    ``digest`` names the column with each row's digest, and ``part`` the one that divides the
    dataset; null is a part of its own and comes first.  Leaves are ordered by ``key``, null
    first, and rows with equal keys by digest.  ``keep`` names further columns to carry along.
    An empty table gives an empty manifest.
    """
    carried = [F.col(quoted(c)).alias(f"_keep{i}") for i, c in enumerate(keep or [])]
    tree = F.coalesce(F.concat(F.lit("="), F.col(quoted(part)).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(quoted(key)).alias("_key"), F.col(quoted(digest)).alias("digest"), *carried)
    steps = _climb(staged(placed(staged(leaves, "leaves"), "tree", ["_key", "digest"]), "leaves"))

    subroots = steps[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("part"))
    above = _climb(staged(placed(subroots, "tree", ["part"]), "subroots"))
    root = above[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    for nodes in reversed(above[:-1]):
        root = _witnessed(nodes, root)
    held = root.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.to_json(F.struct(F.col("digest").alias("s"), F.col("top").alias("r"))).alias("top"))
    for nodes in reversed(steps[:-1]):
        held = _witnessed(nodes, held)
    tops = F.from_json("top", "s string, r string")
    names = [F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep or [])]
    return held.select(F.col("_key").alias(key), F.col("digest").alias("leaf"), tops["s"].alias("subroot"), tops["r"].alias("root"), "path", *names)
