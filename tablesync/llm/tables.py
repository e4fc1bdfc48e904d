"""Reading the corpus tables, and tables an operator writes for itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import prepare_session, shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows then depends on files every executor can read, so a lost executor
    costs only its running tasks, and values such as partition numbers are fixed.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replacing(df: DataFrame, **columns) -> DataFrame:
    """Add columns, replacing any of the same name in either case."""
    taken = {name.lower() for name in columns}
    kept = [F.col(quoted(c)) for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *(column.alias(name) for name, column in columns.items()))


def let(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """``body`` of a struct of named values, each computed once."""
    return F.transform(F.array(F.struct(*(value.alias(name) for name, value in values.items()))), body)[0]
