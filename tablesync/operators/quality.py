"""Data-quality reports.  They count and list problems; they never drop rows or
fail a run.  Each is one aggregation, so a report costs one pass over its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.dates import parse_timestamp
from tablesync.functions.text import normalize_status, trim
from tablesync.operators.lookups import bounded
from tablesync.plans.transform import transform_all
from tablesync.schema import SOURCE_FIELDS, TIMESTAMP_COLUMNS

WEEKDATE_PATTERN = r"\A\d{2}/\d{2}-\d{2}/\d{2}/\d{2}\z"


def _unpivot(counts: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


OUTPUT_RULES = ["done_domain", "month_range", "time_negative", "weekdate_format", "month_matches_start"]


def validate_rules(df: DataFrame) -> DataFrame:
    """Violations of the five output rules, one row per rule, skipped rules
    (absent columns) reported as 0."""
    return _unpivot(df.agg(*count_violations(df)), OUTPUT_RULES, "rule", "violations")


def count_violations(df: DataFrame) -> list[Column]:
    """One count for each of the output rules.

    done_domain: Done neither 0 nor 1 (null violates); month_range: Month outside
    1..12; time_negative: Time below 0; weekdate_format: WeekDate not of the form
    ``MM/DD-MM/DD/YY``; month_matches_start: StartDate's month differs from Month
    (null Month differs).
    """
    cols = set(df.columns)
    rules = {}
    if "Done" in cols:
        rules["done_domain"] = ~F.coalesce(F.col("Done").isin(0, 1), F.lit(False))
    if "Month" in cols:
        rules["month_range"] = F.col("Month").isNotNull() & ~F.col("Month").between(1, 12)
    if "Time" in cols:
        rules["time_negative"] = F.col("Time") < 0
    if "WeekDate" in cols:
        rules["weekdate_format"] = F.col("WeekDate").isNotNull() & ~F.col("WeekDate").rlike(WEEKDATE_PATTERN)
    if {"StartDate", "Month"} <= cols:
        rules["month_matches_start"] = F.col("StartDate").isNotNull() & ~F.coalesce(
            F.month("StartDate") == F.col("Month"), F.lit(False)
        )
    return [
        (F.count_if(F.coalesce(rules[n], F.lit(False))) if n in rules else F.max(F.lit(0)).cast("long")).alias(n)
        for n in OUTPUT_RULES
    ]


def count_unparsed(df: DataFrame, columns: list[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Per raw date column, rows whose month-first parse is null (already-null and
    junk values included).  Always one row per column."""
    aggs = [F.count_if(parse_timestamp(c).isNull()).alias(c) for c in columns]
    return _unpivot(df.agg(*aggs), columns, "column_name", "unparsed")


def negative_duration(start: str = "StartDate", end: str = "EndDate"):
    s, e = parse_timestamp(start), parse_timestamp(end)
    return F.coalesce(e < s, F.lit(False))


def count_negative_durations(extract: DataFrame, by: str = "extract_id") -> DataFrame:
    """Per run, rows whose parsed end is strictly before their parsed start."""
    return extract.groupBy(by).agg(F.count_if(negative_duration()).alias("negative_durations"))


def unmapped_values(extract: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalized statuses the done catalog does not know, with their row counts.
    The extract is aggregated first, so the anti join sees one row per status."""
    counts = (
        extract.select(normalize_status("ConfirmationStatus").alias("ConfirmationStatus"))
        .where(F.col("ConfirmationStatus").isNotNull())
        .groupBy("ConfirmationStatus")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    return counts.join(bounded(catalog.select("ConfirmationStatus")), "ConfirmationStatus", "left_anti")


def extract_quality(extract: DataFrame) -> DataFrame:
    """Per run: rows, missing keys (null, empty or spaces only), unparseable
    starts and negative durations."""
    key = trim("ID")
    return extract.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ID").isNull() | (key == "")).alias("null_keys"),
        F.count_if(parse_timestamp("StartDate").isNull()).alias("unparsed_start"),
        F.count_if(negative_duration()).alias("negative_durations"),
    )


RAW_RULES = {"unparsed_created": "CreatedDate", "unparsed_modified": "LastModifiedDate", "unparsed_start": "StartDate", "unparsed_end": "EndDate"}


def run_quality(extract: DataFrame, services, catalog) -> DataFrame:
    """Per run and rule, the problems among the run's rows: dates that do not parse,
    negative durations, distinct statuses the done catalog lacks, and violations of
    the output rules once the rows are cleaned and repeats are dropped."""
    raw = extract.groupBy("extract_id").agg(
        *[F.count_if(parse_timestamp(c).isNull()).alias(rule) for rule, c in RAW_RULES.items()],
        F.count_if(negative_duration()).alias("negative_durations"),
    )
    statuses = extract.select("extract_id", normalize_status("ConfirmationStatus").alias("ConfirmationStatus"))
    statuses = statuses.where(F.col("ConfirmationStatus").isNotNull()).distinct()
    known = bounded(catalog).select("ConfirmationStatus")
    unmapped = statuses.join(known, "ConfirmationStatus", "left_anti").groupBy("extract_id").agg(F.count(F.lit(1)).alias("unmapped_statuses"))
    derived = ["Done", "Month", "Time", "WeekDate"]
    cleaned = transform_all(extract, services, catalog, distinct=False).select("extract_id", *SOURCE_FIELDS, *derived).distinct()
    broken = cleaned.groupBy("extract_id").agg(*count_violations(cleaned))
    rules = [*RAW_RULES, "negative_durations", "unmapped_statuses", *OUTPUT_RULES]
    counts = raw.join(unmapped, "extract_id", "left").join(broken, "extract_id", "left").fillna(0, rules)
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr("extract_id", f"stack({len(rules)}, {pairs}) as (rule, violations)")
