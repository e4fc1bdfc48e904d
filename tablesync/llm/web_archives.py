"""WARC archives of web pages in which equal payloads are stored once.

Pages are grouped by payload digest.  One page of each group is written as a response
record; the others become revisit records that name it and carry headers only.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import shared_dir
from tablesync.llm.tables import quoted, staged

LEAST_BYTES = 100  # smaller payloads aren't worth a reference
FILE_RECORDS = 2_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # of records whose page has no date
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload string"


def _headers(**fields: Column) -> Column:
    """Header lines in order; those with a null value are left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in fields.items()))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page, in gzip files of at most 2,000 records.

    The response of a payload is the page with the smallest key, null keys last.  Null html is
    an empty payload, a null url an empty one.  Line breaks in a url are percent-encoded.
    Pages are staged first, so that every row keeps its number: equal rows, keys included,
    then still give exactly one response.
    """
    body = F.coalesce(F.col(quoted(html)), F.lit(""))
    uri = F.replace(F.replace(F.coalesce(F.col(quoted(url)), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(quoted(key)).cast("long").alias("key"), uri.alias("url"), body.alias("html"), F.unhex(F.sha2(body, 256)).alias("digest"))
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "archived-pages")

    order = F.struct(F.col("key").isNull(), "key", "row")
    large = F.octet_length("html") >= LEAST_BYTES
    first = rows.where(large).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select("digest", F.col("first.key").alias("first_key"), F.col("first.row").alias("first_row"))
    headers = rows.select("digest", "row").join(first, "digest").where("row <> first_row").select("row", "first_key")
    rows = rows.join(headers.withColumn("revisit", F.lit(True)), "row", "left")

    revisit = F.col("revisit").isNotNull()
    record = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("none")), F.lit(">"))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    head = _headers(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=record(F.col("key")),
        WARC_Date=F.lit(DATE),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        WARC_Profile=F.when(revisit, PROFILE),
        WARC_Refers_To=F.when(revisit, record(F.col("first_key"))),
        X_Payload_Length=F.octet_length("html").cast("string"),
        Content_Type=F.lit("text/html; charset=utf-8"),
        Content_Length=F.octet_length(payload).cast("string"),
    )
    records = rows.select(F.concat(head, F.lit("\r\n\r\n"), payload).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _records(content: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = dict(re.findall(r"^([A-Za-z-]+): (.*?)\r?$", content[at:end].decode(), re.M))
        size = int(head["Content-Length"])
        payload = content[end + 4 : end + 4 + size].decode()
        number = lambda uri: int(uri[10:-1]) if uri and uri != "<urn:page:none>" else None
        yield (
            number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:"),
            int(head["X-Payload-Length"]), number(head.get("WARC-Refers-To")), payload,
        )
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; a revisit's payload is empty."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string()}
        types = [kinds[field.split()[1]] for field in RECORD.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                columns = list(zip(*_records(gzip.decompress(content.as_py())), strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def deduplicated(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder and read their records back."""
    path = shared_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
