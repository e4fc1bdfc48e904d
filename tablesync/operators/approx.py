"""Approximate statistics with stated error bounds.

Both aggregates are mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so they combine map-side and a large group never moves whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.dates import parse_timestamp, week_range_label
from tablesync.functions.numbers import coerce_number
from tablesync.functions.text import trim

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound
# is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group size (0.01%).
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_week(extract: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct numeric patient references per business week of start."""
    parsed = extract.select(parse_timestamp("StartDate").alias("_start"), coerce_number("PatientID").alias("_p"))
    rows = parsed.where(F.col("_start").isNotNull() & F.col("_p").isNotNull()).select(
        week_range_label("_start").alias("WeekDate"), "_p"
    )
    return rows.groupBy("WeekDate").agg(F.approx_count_distinct("_p", rsd).cast("double").alias("patients_est"))


def approx_duration_quantiles(warehouse: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of scheduled minutes per trimmed location, with
    the exact row count."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("StartDate"), F.col("EndDate")) / F.lit(6e7)
    rows = warehouse.where(F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull()).select(
        trim("ServiceLocationName").alias("location"), minutes.alias("_m")
    )
    q = F.percentile_approx("_m", [0.5, 0.9], accuracy)
    return rows.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
