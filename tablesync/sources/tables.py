"""Scans of the sync's tables with declared schemas.

Schemas are declared, never inferred, so a scan reads only the footer it needs and
column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.config import prepare_session
from tablesync.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the sync from ``tables_dir`` with its declared schema."""
    prepare_session(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """The tables in one folder as attributes; each is scanned as it lies."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare_session(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def extract(self) -> DataFrame:
        return self.appointment_extract

    def ledger(self) -> DataFrame:
        return self.appointment_ledger

    def runs(self) -> DataFrame:
        return self.extract_runs
