"""Clean and derive an extract: the first stage of every sync.

Steps run in a fixed order, because later ones read what earlier ones produce:
strip marks, trim, normalize the status, title-case, parse dates, take the date
part, look up the service and the done flag, then add the calendar columns and the
completed hours.  All are column expressions plus two broadcast lookups, so the
whole stage is one narrow, code-generated pass over the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync import preset
from tablesync.functions.dates import completed_hours, iso_week, month_label, parse_timestamp, week_range_label
from tablesync.functions.text import normalize_id, normalize_status, strip_chars, title_case, trim
from tablesync.functions.text import blank_to_null
from tablesync.operators.cleaning import present
from tablesync.operators.lookups import lookup_done, lookup_service
from tablesync.schema import SOURCE_FIELDS

# Columns describing how a row landed rather than the record itself.
LANDING_COLUMNS = ["slice_start", "landed_at"]


def clean_text(df: DataFrame) -> DataFrame:
    """Strip marks, trim, normalize the status, title-case and parse the dates, in
    one projection."""
    exprs = {}
    for c in present(df, SOURCE_FIELDS):
        e = strip_chars(c)
        if c in preset.TRIM_COLUMNS:
            e = trim(e)
        if c == "ConfirmationStatus":
            e = normalize_status(e)
        elif c in preset.TITLE_COLUMNS:
            e = title_case(e)
        elif c in preset.DATETIME_COLUMNS:
            e = parse_timestamp(e)
        exprs[c] = e
    return df.withColumns(exprs)


def derive_calendar(df: DataFrame) -> DataFrame:
    """Date part, month, business-week labels, month label, ISO week and hours, in
    one projection."""
    return df.withColumns(
        {
            "StartOnlyDate": F.to_date("StartDate"),
            "Month": F.month("StartDate"),
            "WeekDate": week_range_label("StartDate"),
            "CreationWeekDate": week_range_label("CreatedDate"),
            "MonthDate": month_label("StartDate"),
            "Week": iso_week("StartDate"),
            "Time": completed_hours("StartDate", "EndDate", "Done"),
        }
    )


def transform_all(
    extract: DataFrame,
    services,
    catalog,
    distinct: bool = True,
) -> DataFrame:
    """Clean and derive extract rows.  ``services`` and ``catalog`` are the loaded
    lookups (plain or size-checked).  With ``distinct`` exact repeats after cleaning
    collapse; the landing metadata (``slice_start``, ``landed_at``) is dropped first,
    since it differs for every landed copy of a record.  Afterwards empty text
    becomes null, and rows without a key drop."""
    df = clean_text(extract)
    df = lookup_service(df, services)
    df = lookup_done(df, catalog)
    df = derive_calendar(df)
    if distinct:
        df = df.drop(*LANDING_COLUMNS).distinct()
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    exprs = {c: blank_to_null(c) for c in text}
    exprs["ID"] = normalize_id("ID")
    df = df.withColumns(exprs)
    return df.where(F.col("ID").isNotNull())
