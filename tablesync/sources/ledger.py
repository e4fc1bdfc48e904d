"""The stored ledger: an all-text copy of every exported row, with its sheet row
number ``_ord`` as the only row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.config import shared_dir
from tablesync.functions.dates import parse_timestamp, parse_us_date
from tablesync.functions.numbers import coerce_number, whole_number
from tablesync.functions.text import blank_to_null, normalize_id
from tablesync.schema import EXPORT_COLUMNS, ID_COLUMNS, INT_COLUMNS, TIMESTAMP_COLUMNS, export_type
from tablesync.sinks.tables import CSV_OPTIONS

def typed_ledger_columns(df: DataFrame) -> dict:
    """Expressions that type the 24 text cells of a ledger row."""
    exprs = {}
    for c in EXPORT_COLUMNS:
        if c not in df.columns:
            exprs[c] = F.lit(None)
            continue
        if c in ID_COLUMNS:
            exprs[c] = normalize_id(c)
        elif c in TIMESTAMP_COLUMNS:
            exprs[c] = parse_timestamp(c)
        elif c == "StartOnlyDate":
            exprs[c] = parse_us_date(c)
        elif c in INT_COLUMNS:
            exprs[c] = whole_number(c)
        elif c == "Time":
            exprs[c] = coerce_number(c)
        else:
            exprs[c] = blank_to_null(c)
    return exprs

def scan_ledger(ledger: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ledger rows with ``_ord``; rows without a usable key (blank rows) drop.

    Identifiers are normalized, other text turns empty cells into null, dates parse
    month first, ``StartOnlyDate`` parses as ``M/D/YYYY``, ``Done``/``Month``/``Week``
    keep whole numbers only and ``Time`` keeps any number.  Repeated keys stay, and so do the
    further columns ``keep``.
    """
    exprs = typed_ledger_columns(ledger)
    typed = ledger.select(F.col("_ord"), *keep, *[exprs[c].alias(c) for c in EXPORT_COLUMNS])

    typed = typed.select("_ord", *keep, *[F.col(c).cast(export_type(c)).alias(c) for c in EXPORT_COLUMNS])
    return typed.where(F.col("ID").isNotNull())

def ledger_keys(ledger: DataFrame) -> DataFrame:
    """``_ord`` and normalized ``ID`` of every ledger row, null keys included."""
    return ledger.select("_ord", normalize_id("ID").alias("ID"))


def scan_records(spark: SparkSession, path: str, columns: list[str], first_row: int = 2, header: bool = True) -> DataFrame:
    """Read a text table of one or more files as all-text rows with ``_ord``, their row number.

    Files count in the order of their paths, each with its own header line, as if they were
    one sheet with a single header: rows are numbered from ``first_row`` on, 2 for a sheet
    whose row 1 is the header.  Null comes back as empty text.  A file with quoted line breaks
    can't be split, so its rows have increasing ids; the rows are landed with these ids, and
    only one row of counts for each file is summed up.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.schema(schema).options(**{**CSV_OPTIONS, "header": str(header).lower()}).csv(path)
    landed = shared_dir(spark, "sheet")
    texts = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]
    rows.select(*texts, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")).write.parquet(landed)
    rows = spark.read.parquet(landed)
    files = rows.groupBy("_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_first") + first_row).alias("_shift"))
    return rows.join(starts, "_file").select(*columns, (F.col("_row") + F.col("_shift")).alias("_ord"))
