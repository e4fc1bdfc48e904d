"""Running aggregates over extract rows as they land.

Rows stream from the landed extract table.  The aggregation state lives in the
query's checkpoint, so a restart resumes where it stopped and neither loses nor
double-counts rows.  Each micro-batch replaces a small result table with the
complete aggregate.  A late row counts toward its own run, because the grouping
key is the row's ``extract_id``, not the time it landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import prepare_session
from tablesync.functions.text import normalize_status
from tablesync.operators.quality import extract_quality
from tablesync.schema import EXTRACT_SCHEMA


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder of files as it is, a
    single file as a one-file glob pattern, since the source lists a folder."""
    if path.endswith(".parquet") and "*" not in path:
        return path[:-1] + "[t]"
    return path


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed extract table read as a stream with its declared schema."""
    prepare_session(spark)
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def status_counts(rows: DataFrame) -> DataFrame:
    """Rows per run and normalized status; a null status groups as null."""
    return rows.groupBy("extract_id", normalize_status("ConfirmationStatus").alias("ConfirmationStatus")).agg(
        F.count(F.lit(1)).alias("rows")
    )


INDEX_SCHEMA = "batch_id long, path string"


def run_to_table(aggregate: DataFrame, out_dir: str, available_now: bool = True) -> str:
    """Run a streaming aggregate in complete mode and return the folder holding the
    latest complete result.

    State lives in ``out_dir/checkpoint``.  Each micro-batch writes the complete
    aggregate to a new folder and records it in a small index keyed by batch id;
    batch ids continue across restarts, so the greatest id is the latest result,
    also after a restart that finds nothing new.  No folder is ever overwritten.
    """
    spark = aggregate.sparkSession
    index = f"{out_dir}/results-index"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/result-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(batch_id, path)], INDEX_SCHEMA).write.mode("append").parquet(index)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()
    latest = spark.read.schema(INDEX_SCHEMA).parquet(index).orderBy(F.col("batch_id").desc()).first()
    return latest.path


def stream_aggregate(
    spark: SparkSession,
    landed_path: str,
    out_dir: str,
    build: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``landed_path`` through ``build`` and return the latest result.  A
    rerun with the same ``out_dir`` resumes from its checkpoint."""
    result = run_to_table(build(landed_stream(spark, landed_path, max_files_per_trigger)), out_dir)
    return spark.read.parquet(result)


def status_stream_counts(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    return stream_aggregate(spark, landed_path, out_dir, status_counts)


def extract_quality_stream(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    return stream_aggregate(spark, landed_path, out_dir, extract_quality)
