"""A uniformly random division of rows into shards of exactly equal size.

Sorting all rows by a random key would shuffle them through one global order.  Here each
partition is put in random order where it lies.  How many of its rows go to each shard is
drawn from the exact distribution of a uniform shuffle: a table of counts with given row
sums (partitions) and column sums (shards), filled by hypergeometric draws.  The rows are
then exchanged once and put in random order again within their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tablesync.llm.tables import let, quoted, staged

BLOCK_ROWS = 250_000  # rows of a shard that one task puts in order
BROADCAST_CELLS = 1_000_000  # counts; 8 MB


def _steps(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(1).cast("long"), n)).otherwise(F.array().cast("array<bigint>"))


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones.

    Inverts the distribution at ``u``, uniform in [0, 1).  Probabilities relative to the
    mode follow from ratios of neighbours, summed until they no longer count in doubles.
    """
    number = lambda c: c.cast("double")

    def up(s: Column, k: Column) -> Column:
        return (number(s["marked"]) - k) * (number(s["drawn"]) - k) / ((k + 1.0) * (number(s["rest"]) - s["drawn"] + k + 1.0))

    def down(s: Column, k: Column) -> Column:
        return number(k) * (number(s["rest"]) - s["drawn"] + k) / ((number(s["marked"]) - k + 1.0) * (number(s["drawn"]) - k + 1.0))

    def weight(s: Column, steps: Column, ratio, sign: int) -> Column:
        def add(a: Column, i: Column) -> Column:
            w = a["w"] * ratio(s, s["mode"] + sign * (i - 1))
            return F.struct(w.alias("w"), (a["sum"] + w).alias("sum"))

        return F.aggregate(steps, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), add)["sum"]

    def walk(s: Column, steps: Column, ratio, sign: int, left: Column) -> Column:
        def move(a: Column, i: Column) -> Column:
            w = a["w"] * ratio(s, s["mode"] + sign * (i - 1))
            on = F.struct(w.alias("w"), (a["left"] - w).alias("left"), (s["mode"] + sign * i).alias("k"))
            return F.when(a["left"] < 0, a).otherwise(on)

        start = F.struct(F.lit(1.0).alias("w"), left.alias("left"), s["mode"].alias("k"))
        return F.aggregate(steps, start, move)["k"]

    def pick(s: Column) -> Column:
        return (
            F.when(s["at"] < 1, s["mode"])
            .when(s["at"] < 1 + s["above"], walk(s, _steps(s["up"]), up, 1, s["at"] - 1))
            .otherwise(walk(s, _steps(s["down"]), down, -1, s["at"] - 1 - s["above"]))
        )

    names = ("marked", "drawn", "rest", "mode", "up", "down")
    n, k, d = number(total), number(marked), number(drawn)
    spread = F.sqrt(F.greatest(F.lit(0.0), d * (k / n) * ((n - k) / n) * ((n - d) / F.greatest(n - 1, F.lit(1.0)))))
    first = {
        "marked": marked, "drawn": drawn, "rest": total - marked, "u": u,
        "low": F.greatest(F.lit(0).cast("long"), drawn + marked - total), "high": F.least(marked, drawn),
        "near": F.floor((d + 1) * (k + 1) / (n + 2)), "reach": F.ceil(9 * spread) + 15,
    }

    def bounded(s: Column) -> Column:
        mode = F.least(F.greatest(s["near"], s["low"]), s["high"])
        return let({"marked": s["marked"], "drawn": s["drawn"], "rest": s["rest"], "u": s["u"], "mode": mode, "up": F.least(s["high"] - mode, s["reach"]), "down": F.least(mode - s["low"], s["reach"])}, weighed)

    def weighed(s: Column) -> Column:
        sums = {"above": weight(s, _steps(s["up"]), up, 1), "below": weight(s, _steps(s["down"]), down, -1)}
        return let({c: s[c] for c in (*names, "u")} | sums, placed)

    def placed(s: Column) -> Column:
        return let({c: s[c] for c in (*names, "above")} | {"at": s["u"] * (1 + s["above"] + s["below"])}, pick)

    return F.when((total <= 0) | (drawn <= 0) | (marked <= 0), F.lit(0).cast("long")).otherwise(let(first, bounded))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / float(1 << 53)


def deal(sizes: Column, places: Column, *keys: Column) -> Column:
    """A random table of counts: one row for each size, one column for each place.

    Rows add up to ``sizes`` and columns to ``places``, which have the same total.  Every
    table is as likely as under a uniform shuffle.  ``keys`` choose the random numbers.
    """
    empty = F.array().cast("array<bigint>")

    def add_row(a: Column, size: Column) -> Column:
        def add_cell(b: Column, free: Column) -> Column:
            x = hypergeometric(b["open"], free, b["left"], _uniform(*keys, F.size(a["table"]), F.size(b["row"])))
            return let({"x": x}, lambda s: F.struct(F.concat(b["row"], F.array(s["x"])).alias("row"), (b["left"] - s["x"]).alias("left"), (b["open"] - free).alias("open")))

        total = F.aggregate(a["free"], F.lit(0).cast("long"), lambda x, y: x + y)
        row = F.aggregate(a["free"], F.struct(empty.alias("row"), size.alias("left"), total.alias("open")), add_cell)["row"]
        return let({"row": row}, lambda s: F.struct(F.concat(a["table"], F.array(s["row"])).alias("table"), F.zip_with(a["free"], s["row"], lambda x, y: x - y).alias("free")))

    start = F.struct(F.array().cast("array<array<bigint>>").alias("table"), places.alias("free"))
    return F.aggregate(sizes, start, add_row)["table"]


def _counts(sizes: DataFrame, parts: int, shard_sizes: list[int], seed: int) -> DataFrame:
    """For each partition, how many of its rows go to each shard.

    Rows are first dealt to about sqrt(parts) groups of partitions, then within each group,
    so that groups are dealt side by side.
    """
    groups = sizes.groupBy((F.col("part") % max(1, math.isqrt(parts))).alias("group")).agg(F.array_sort(F.collect_list(F.struct("part", "n"))).alias("parts"))
    groups = groups.select("group", "parts", F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n"))
    top = groups.groupBy().agg(F.array_sort(F.collect_list(F.struct("group", "n", "parts"))).alias("groups"))
    places = F.array(*(F.lit(n).cast("long") for n in shard_sizes))
    top = top.select("groups", deal(F.transform("groups", lambda g: g["n"]), places, F.lit(seed)).alias("table"))
    each = top.select(F.explode(F.arrays_zip("groups", "table")).alias("g")).select("g.groups.*", F.col("g.table").alias("places"))
    each = each.repartition("group").select("parts", deal(F.transform("parts", lambda p: p["n"]), F.col("places"), F.lit(seed), F.col("group")).alias("table"))
    return each.select(F.explode(F.arrays_zip("parts", "table")).alias("p")).select("p.parts.part", F.col("p.table").alias("counts"))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Every assignment of rows to places is equally likely, and shard sizes differ by one row
    at most.  Repeated rows and nulls are rows like any other; an empty table gives an empty
    result.  Columns named shard or slot are replaced.
    """
    kept = [F.col(quoted(c)) for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"), F.rand(seed).alias("order")).sortWithinPartitions("order")
    rank = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = staged(rows.select("row", F.spark_partition_id().alias("part"), rank.alias("rank")), "shuffled-rows")

    sizes = staged(rows.groupBy("part").agg(F.count("*").alias("n")), "partition-sizes")
    parts, total = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shard_sizes = [total // shards + (i < total % shards) for i in range(shards)]
    counts = staged(_counts(sizes, parts, shard_sizes, seed), "shard-counts")
    if parts * shards <= BROADCAST_CELLS:
        counts = F.broadcast(counts)
    upto = F.aggregate("counts", F.struct(F.lit(0).alias("shard"), F.col("rank").alias("left")), lambda a, n: F.when(a["left"] < 0, a).otherwise(F.struct((a["shard"] + 1).alias("shard"), (a["left"] - n).alias("left"))))
    dealt = rows.join(counts, "part").select("row", (upto["shard"] - 1).alias("shard"), F.xxhash64(F.lit(seed), F.lit("slot"), "part", "rank").alias("order"))

    blocks = max(1, math.ceil(total / shards / BLOCK_ROWS))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("order"), F.lit(blocks)))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    if blocks * shards <= BROADCAST_CELLS:
        starts = F.broadcast(starts)
    slot = F.col("start") + F.row_number().over(W.partitionBy("shard", "block").orderBy("order")) - 1
    return dealt.join(starts, ["shard", "block"]).select("row.*", "shard", slot.alias("slot"))
