"""Comparing two tables by checksums of key ranges, so that equal parts aren't read row by row.

Keys are spread over 65,536 ranges by their hash.  A range's checksum adds up the hashes of
its rows, so it doesn't depend on their order, ranges add up to their parents' checksums, and
a sync can update stored checksums from its changes alone.  Two tables are compared from the
root down; only below a difference are smaller ranges looked at, and only the rows of the
smallest differing ranges are compared by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.functions.render import plain_text, row_hash
from tablesync.operators.lookups import bounded
from tablesync.schema import KEY

RANGE_BITS = 16
PARENT_BITS = 8
SUMS = ["rows", "low", "high"]


def key_range(key: str = KEY) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - RANGE_BITS).cast("int")


def checksums(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows and checksum of every key range: (range, rows, low, high).

    The two halves of the rows' hashes are added up apart, so the sums don't overflow.
    """
    columns = [(f.name, f.dataType) for f in sorted(df.schema.fields, key=lambda f: f.name)]
    hashed = df.select(key_range(key).alias("range"), row_hash(columns).alias("h"))
    return hashed.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("h", 32)).alias("high"),
    )


def update_checksums(stored: DataFrame, removed: DataFrame, added: DataFrame, key: str = KEY) -> DataFrame:
    """Stored checksums after rows were removed and added, without reading the others."""
    gone = checksums(removed, key).select("range", *[(-F.col(c)).alias(c) for c in SUMS])
    total = stored.unionByName(gone).unionByName(checksums(added, key)).groupBy("range")
    return total.agg(*[F.sum(c).alias(c) for c in SUMS]).where("rows <> 0")


def _parent() -> Column:
    return F.shiftright("range", RANGE_BITS - PARENT_BITS)


def _unequal(one: DataFrame, other: DataFrame, by: Column) -> DataFrame:
    signed = one.unionByName(other.select("range", *[(-F.col(c)).alias(c) for c in SUMS]))
    sums = signed.groupBy(by.alias("range")).agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.where(" or ".join(f"{c} <> 0" for c in SUMS)).select("range")


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """The ranges whose checksums differ: (range).  First the parents are compared, then only
    the ranges below those that differ."""
    parents = F.broadcast(_unequal(one, other, _parent()).withColumnRenamed("range", "parent"))  # 256 rows at most
    below = (t.join(parents, _parent() == F.col("parent"), "left_semi") for t in (one, other))
    return _unequal(*below, F.col("range"))


def differences(one: DataFrame, other: DataFrame, ranges: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """Every value in which two tables with one row per key differ: key, ``column_name``,
    ``one`` and ``other`` as text.

    Columns compare by value; in text columns null equals empty text.  A key that one table
    lacks gives a single row, named by the key's column, with null on that side.  With
    ``ranges`` only rows of these key ranges are read on.
    """
    if ranges is not None:
        hint = bounded(ranges)
        one, other = (t.join(hint, key_range(key) == hint["range"], "left_semi") for t in (one, other))
    types = {f.name: f.dataType for f in one.schema.fields}
    columns = [c for c in one.columns if c != key]
    a = one.select(key, F.struct(*columns).alias("a"))
    b = other.select(F.col(key).alias("_key"), F.struct(*columns).alias("b"))
    joined = a.join(b, F.col(key) == F.col("_key"), "full")

    def differs(c: str) -> Column:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        if isinstance(types[c], StringType):
            return F.coalesce(x, F.lit("")) != F.coalesce(y, F.lit(""))
        return ~x.eqNullSafe(y)

    def entry(name: str, x: Column, y: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), x.alias("one"), y.alias("other"))

    values = [F.when(differs(c), entry(c, plain_text(f"a.{c}", types[c]), plain_text(f"b.{c}", types[c]))) for c in columns]
    missing = F.array(entry(key, F.col(key).cast("string"), F.col("_key").cast("string")))
    found = F.when(F.col("a").isNull() | F.col("b").isNull(), missing).otherwise(F.array_compact(F.array(*values)))
    return joined.select(F.coalesce(key, "_key").alias(key), F.explode(found).alias("d")).select(key, "d.*")
