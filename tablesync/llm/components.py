"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """Map every ``a`` and ``b`` of ``links`` to the smallest value linked to it: (node, root).

    Each step links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, so that chains shorten by about half.  Minima are
    summed up before the shuffle and joins may be split, so a node can have any number of links.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = staged(links.where("a <> b").select(*ordered).distinct(), "links")
    size = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        links = staged(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        size = now
