"""Raw response text of the scheduling API, read as it arrives.

Each fetch of a page is parsed once, when it lands.  Readable pages and fetches that can't be
read go to separate parts of one table, written exactly once.  A page that was fetched again
counts once, by its earliest readable fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.schema import API_ELEMENT_SCHEMA, SOURCE_FIELDS
from tablesync.sources.api import appointments, first_fetches

FETCH_SCHEMA = "request_id long, extract_id long, slice_start string, page int, fetched_at timestamp, content string"
PAGE = ["extract_id", "slice_start", "page"]
_ELEMENTS = ", ".join(f"{f.name}: string" for f in API_ELEMENT_SCHEMA)
_PAYLOAD = f"AppointmentData array<struct<{_ELEMENTS}>>, _corrupt string"
_OPTIONS = {"rowTag": "Appointments", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


class UnreadablePages(RuntimeError):
    """Some pages have no fetch that can be read, so their appointments would look deleted."""


def parse_payloads(fetches: DataFrame) -> DataFrame:
    """Replace ``content`` by ``Appointments``, as in typed responses, and ``readable``.

    Text is kept exactly; a missing field is null and an empty one empty text.  Of a fetch
    that breaks off nothing is kept, not even its intact part.
    """
    parsed = fetches.withColumn("_p", F.from_xml("content", _PAYLOAD, _OPTIONS))
    readable = F.col("_p").isNotNull() & F.col("_p._corrupt").isNull()
    content = F.when(readable, F.struct(F.col("_p.AppointmentData").alias("AppointmentData")))
    return parsed.select("request_id", *PAGE, "fetched_at", content.alias("Appointments"), readable.alias("readable"))


def land_payloads(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse the fetches that have arrived in ``path`` since the last call, and return all pages
    landed in ``out`` so far, each once, and the fetches that couldn't be read.

    Raises if a page has no readable fetch.
    """
    stream = parse_payloads(spark.readStream.schema(FETCH_SCHEMA).parquet(path))
    writer = stream.writeStream.format("parquet").partitionBy("readable").option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start(f"{out}/fetches").awaitTermination()
    landed = spark.read.schema(stream.schema).parquet(f"{out}/fetches")
    readable, unreadable = landed.where("readable"), landed.where("not readable").drop("Appointments", "readable")
    lost = unreadable.select(*PAGE).distinct().join(readable.select(*PAGE), PAGE, "left_anti").take(5)
    if lost:
        raise UnreadablePages("no readable fetch of " + ", ".join(f"run {r.extract_id} slice {r.slice_start} page {r.page}" for r in lost))
    return first_fetches(readable), unreadable


def landed_appointments(pages: DataFrame) -> DataFrame:
    """One row for each appointment of the landed pages, with the page's key."""
    return appointments(pages, PAGE).select(*PAGE, *SOURCE_FIELDS)
