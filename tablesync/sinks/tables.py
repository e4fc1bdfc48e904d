"""Writing tables.

Tables are written through Spark's writers only.  A catalog table lives in a
namespace that must exist before anything is written.  Text exports write a header line
and replace the export that was there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

VERSIONS = "version long, folder string"  # of a text export

# CSV options that keep every value exactly: no white-space trimming on write,
# RFC 4180 quoting so long notes with quotes and line breaks survive, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace whose tables live under ``location``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def check_destination(spark: SparkSession, table: str) -> str:
    """Return ``table`` if its namespace exists, else raise before writing."""
    namespace, _, name = table.rpartition(".")
    if not namespace or not name:
        raise ValueError(f"destination {table!r} must be namespace.table")
    if not spark.catalog.databaseExists(namespace):
        raise ValueError(f"destination namespace {namespace!r} does not exist")
    return table


def write_table(df: DataFrame, table: str, mode: str = "replace") -> DataFrame:
    """Write ``df`` to catalog table ``table`` in mode ``replace``, ``append`` or
    ``fail`` (raises if the table exists) and return the table as read back."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    spark = df.sparkSession
    check_destination(spark, table)
    df.write.mode(MODES[mode]).format("parquet").saveAsTable(table)
    return spark.table(table)


def replace_table_data(df: DataFrame, table: str, new_location: str) -> DataFrame:
    """Replace a catalog table's data with ``df``, even when ``df`` reads the table.

    ``df`` is written to ``new_location`` first; only then is the table pointed at
    it, so a failure before the switch leaves the old data in place.  Returns the
    table as read back.
    """
    spark = df.sparkSession
    check_destination(spark, table)
    df.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def export_text_files(df: DataFrame, path: str, header: bool = True, max_records_per_file: int | None = None, replace: bool = False) -> None:
    """Write every row as header-first CSV text to a new version under ``path``.

    Readers see a version once it is complete.  With ``replace`` it takes the place of the one
    that was there, whatever process wrote it; otherwise an existing export is an error.  Old
    versions are no longer read, and are left for the storage's own expiry.
    """
    spark = df.sparkSession
    last = _versions(spark, path).agg(F.max("version")).first()[0]
    if last is not None and not replace:
        raise ValueError(f"{path} holds an export already")
    folder = f"files-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**{**CSV_OPTIONS, "header": str(header).lower()})
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.csv(f"{path}/{folder}")
    version = spark.createDataFrame([((last or 0) + 1, folder)], VERSIONS)
    version.coalesce(1).write.mode("append").json(f"{path}/versions")


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).json(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def exported_folder(spark: SparkSession, path: str) -> str:
    """The folder with the current files of an export."""
    newest = _versions(spark, path).orderBy(F.desc("version"), F.desc("folder")).first()
    if newest is None:
        raise ValueError(f"{path} holds no export")
    return f"{path}/{newest.folder}"


def read_text_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as all-text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(exported_folder(spark, path))
