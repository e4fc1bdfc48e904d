"""Sending rows to an outside service that takes one small batch per call.

Rows are numbered without gathering them in one task, and every batch is sent whole by one task.
The service keeps a batch under its number, so a repeated call, by a retry or by a task that
Spark ran again, replaces the batch instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tablesync.config import shared_dir

ATTEMPTS = 3
BATCH_ROWS = {"update": 200, "append": 500}

# Takes a batch's number and rows, and makes them visible whole or raises.
Send = Callable[[int, list[Row]], None]


def in_batches(rows: DataFrame, sizes: dict[str, int] = BATCH_ROWS, action: str = "action") -> DataFrame:
    """Add ``batch``: numbers from 1 without gaps, in the order of ``sizes``.

    Every batch holds rows of one action, as many as ``sizes`` allows but for the last of each.
    The rows are landed once, so that their numbers stay the same however often they are read.
    """
    path = shared_dir(rows.sparkSession, "batches")
    rows.sortWithinPartitions(action).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    landed = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    parts = landed.groupBy(action, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(action).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(action, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))

    totals = {row[action]: row.n for row in landed.groupBy(action).agg(F.count("*").alias("n")).collect()}
    number, first = F.lit(None).cast("long"), 1
    place = F.col("_row") + F.col("_shift")
    for name, size in sizes.items():
        number = F.when(F.col(action) == name, F.floor(place / size) + first).otherwise(number)
        first += -(-totals.get(name, 0) // size)
    return landed.join(parts, [action, "_part"]).select(number.alias("batch"), *rows.columns)


class _Sent(WriterCommitMessage):
    """A task has sent all of its batches."""


class _BatchWriter(DataSourceWriter):
    def __init__(self, send: Send):
        self.send = send

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        for number, rows in groupby(iterator, key=lambda row: row["batch"]):
            batch = list(rows)
            for attempt in range(1, ATTEMPTS + 1):
                try:
                    self.send(number, batch)
                    break
                except Exception:
                    if attempt == ATTEMPTS:
                        raise
        return _Sent()


class _BatchSink(DataSource):
    send: Send | None = None

    @classmethod
    def name(cls) -> str:
        return "tablesync_batches"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _BatchWriter(type(self).send)


def push_batches(batched: DataFrame, send: Send) -> None:
    """Send every batch of :func:`in_batches` through ``send``, several at a time.

    A failed call is repeated, ``ATTEMPTS`` calls in all; then the write fails.
    """

    class BoundSink(_BatchSink):
        pass

    BoundSink.send = staticmethod(send)
    batched.sparkSession.dataSource.register(BoundSink)
    batched.repartition("batch").sortWithinPartitions("batch").write.format(BoundSink.name()).mode("append").save()
