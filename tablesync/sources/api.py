"""API payloads: paged responses and the sliced fetch of one run.

The scheduling API answers one request per slice, in pages.  A table of landed
payloads is flattened with ``explode`` (no Python), and a live fetch runs as a
Python data source with one input partition per slice, so Spark schedules the
requests and any failed slice fails the whole read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tablesync.schema import API_FIELD_NAMES, EXTRACT_SCHEMA, SOURCE_FIELDS


def flatten_response(responses: DataFrame) -> DataFrame:
    """One row per element of ``Appointments.AppointmentData``, values unchanged.

    A null container or an empty list gives no rows; ``ResourceName1`` becomes
    ``Provider``.  A page fetched twice yields its elements once per request.
    """
    return appointments(responses, ["request_id", "extract_id"])


def appointments(responses: DataFrame, page_columns: list[str]) -> DataFrame:
    exploded = responses.select(*page_columns, F.explode("Appointments.AppointmentData").alias("a"))
    fields = [F.col(f"a.{api}").alias(name) for api, name in zip(API_FIELD_NAMES, SOURCE_FIELDS)]
    return exploded.select(*page_columns, *fields)


def extract_from_responses(responses: DataFrame) -> DataFrame:
    """The pages' appointments in the extract's columns, landed when their page was
    fetched."""
    rows = appointments(responses, ["extract_id", "slice_start", "fetched_at"])
    return rows.withColumnRenamed("fetched_at", "landed_at").select(*EXTRACT_SCHEMA.fieldNames())


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Keep the first fetch of each page (earliest ``fetched_at``, then smallest
    ``request_id``) and count its appointments (0 for an empty or null list).

    A grouped ``min`` over a struct combines map-side, so pages fetched many times
    never meet in one task as whole payloads.
    """
    first = responses.groupBy("extract_id", "slice_start", "page").agg(
        F.min(
            F.struct(
                "fetched_at",
                "request_id",
                F.coalesce(F.size("Appointments.AppointmentData"), F.lit(0)).alias("n"),
            )
        ).alias("f")
    )
    return first.select(
        "extract_id",
        "slice_start",
        "page",
        F.col("f.request_id").alias("request_id"),
        F.greatest(F.col("f.n"), F.lit(0)).cast("int").alias("appointments"),
    )


def first_fetches(responses: DataFrame) -> DataFrame:
    """The responses themselves, reduced to the first fetch of each page."""
    keys = dedupe_responses(responses).select("request_id")
    return responses.join(keys, "request_id", "left_semi")


# A fetch takes (slice_start, slice_end) as ISO dates and yields row tuples in
# the order of the reader's schema.
Fetch = Callable[[str, str], Iterable[tuple]]


class _SlicePartition(InputPartition):
    def __init__(self, slice_start: str, slice_end: str):
        self.slice_start = slice_start
        self.slice_end = slice_end


class _SliceReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.slices = [s.split("/") for s in options["slices"].split(",") if s]
        self.fetch = fetch

    def partitions(self):
        return [_SlicePartition(a, b) for a, b in self.slices]

    def read(self, partition: _SlicePartition):
        yield from self.fetch(partition.slice_start, partition.slice_end)


class SlicedSource(DataSource):
    """A Python data source that reads one slice per input partition with the
    class's fetch function.  Options: ``slices`` (comma-separated ``start/end`` ISO
    dates) and ``schema`` (DDL).  :func:`read_sliced` binds a fetch function."""

    fetch: Fetch | None = None

    @classmethod
    def name(cls) -> str:
        return "tablesync_slices"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema: StructType):
        return _SliceReader(self.options, type(self).fetch)


def read_sliced(spark: SparkSession, fetch: Fetch, slices: list[tuple[str, str]], schema: StructType) -> DataFrame:
    """Read ``slices`` in parallel through ``fetch``, one Spark task per slice.

    An exception raised by ``fetch`` fails its task and so the whole read; Spark's
    task retry repeats only the failed slice.
    """

    class BoundSource(SlicedSource):
        pass

    BoundSource.fetch = staticmethod(fetch)
    spark.dataSource.register(BoundSource)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return (
        spark.read.format(BoundSource.name())
        .option("slices", ",".join(f"{a}/{b}" for a, b in slices))
        .option("schema", ddl)
        .load()
    )
