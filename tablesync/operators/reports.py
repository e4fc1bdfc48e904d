"""Business and consistency reports over the warehouse, ledger and extract.

Group keys keep nulls as their own group and compare text exactly.  Every report
aggregates before it joins, so a join sees at most one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.functions.text import normalize_id
from tablesync.operators.lookups import patient_value
from tablesync.sources.runs import wall_clock


def weekly_service_hours(warehouse: DataFrame) -> DataFrame:
    """Per (WeekDate, Service): appointments, completed (Done = 1) and hours."""
    return warehouse.groupBy("WeekDate", "Service").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.coalesce(F.col("Done") == 1, F.lit(False))).alias("completed"),
        F.coalesce(F.sum("Time"), F.lit(0.0)).alias("hours"),
    )


def provider_month_utilization(warehouse: DataFrame) -> DataFrame:
    """Per (Provider, MonthDate): booked, completed, no-show and deleted
    appointments and completed hours."""
    status = F.col("ConfirmationStatus")
    return warehouse.groupBy("Provider", "MonthDate").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.coalesce(F.col("Done") == 1, F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(status == preset.NO_SHOW_STATUS, F.lit(False))).alias("no_shows"),
        F.count_if(F.coalesce(status == preset.DELETED_STATUS, F.lit(False))).alias("deleted"),
        F.coalesce(F.sum("Time"), F.lit(0.0)).alias("hours"),
    )


def payer_mix_by_month(warehouse: DataFrame) -> DataFrame:
    """Each case name's share of its month's appointments.  The month total is a
    window over the already aggregated (month, case name) rows."""
    counts = warehouse.groupBy("MonthDate", "PatientCaseName").agg(F.count(F.lit(1)).alias("appointments"))
    total = F.sum("appointments").over(Window.partitionBy("MonthDate"))
    return counts.withColumn("share", F.col("appointments") / total)


def orphan_patients(extract: DataFrame, patients: DataFrame) -> DataFrame:
    """Numeric patient references matching no patient record, with row counts.
    Non-whole references count under their value rounded toward zero."""
    refs = extract.groupBy(patient_value("PatientID").alias("value")).agg(F.count(F.lit(1)).alias("rows")).where("value IS NOT NULL")
    known = patients.select(F.col("ID").cast("decimal(38,9)").alias("value")).where("value IS NOT NULL").distinct()
    orphans = refs.join(known, "value", "left_anti").select(F.col("value").try_cast("long").alias("patient_id"), "rows")
    return orphans.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.sum("rows").alias("rows"))


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Normalized ledger keys stored on two or more rows: copies, distinct raw
    statuses (null counted as a value) and the first and last ``_ord``."""
    keyed = ledger.select(normalize_id("ID").alias("ID"), "ConfirmationStatus", "_ord").where(F.col("ID").isNotNull())
    agg = keyed.groupBy("ID").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct("ConfirmationStatus") + F.max(F.col("ConfirmationStatus").isNull().cast("int"))).alias("statuses"),
        F.min("_ord").alias("first_ord"),
        F.max("_ord").alias("last_ord"),
    )
    return agg.where(F.col("copies") >= 2).withColumn("statuses", F.col("statuses").cast("long"))


def ledger_warehouse_drift(ledger_last: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Keys held by one side only, and keys whose raw statuses differ (null equals
    empty text).  ``ledger_last`` holds one row per key."""
    l = ledger_last.select("ID", F.lit(True).alias("_l"), F.col("ConfirmationStatus").alias("ledger_status"))
    w = warehouse.select("ID", F.lit(True).alias("_w"), F.col("ConfirmationStatus").alias("warehouse_status"))
    j = l.join(w, "ID", "full")
    kind = (
        F.when(F.col("_w").isNull(), F.lit("ledger_only"))
        .when(F.col("_l").isNull(), F.lit("warehouse_only"))
        .when(F.coalesce("ledger_status", F.lit("")) != F.coalesce("warehouse_status", F.lit("")), F.lit("status_differs"))
    )
    return j.select("ID", kind.alias("kind"), "ledger_status", "warehouse_status").where(F.col("kind").isNotNull())


def provider_overbooking(warehouse: DataFrame) -> DataFrame:
    """Per provider and start day: appointments, the most at one moment, and the minutes
    with at least one and with two or more in progress.

    Starts and ends are summed per moment before the running count, so a group holds
    at most one row per distinct clock time.  An appointment past midnight counts for
    the day it starts on.
    """
    booked = F.coalesce(~F.col("ConfirmationStatus").isin(*preset.FREED_STATUSES), F.lit(True))
    rows = warehouse.where((F.col("Provider") != "") & (F.col("EndDate") > F.col("StartDate")) & booked)
    edges = F.array(F.struct(F.col("StartDate").alias("at"), F.lit(1).alias("step")), F.struct(F.col("EndDate").alias("at"), F.lit(-1).alias("step")))
    moments = rows.select("Provider", F.to_date("StartDate").alias("day"), F.inline(edges)).groupBy("Provider", "day", "at")
    moments = moments.agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    in_order = Window.partitionBy("Provider", "day").orderBy("at")
    running = moments.select(
        "Provider",
        "day",
        "starts",
        F.sum("step").over(in_order).alias("busy"),
        F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(in_order)).alias("micros"),
    )

    def minutes(least: int):
        return F.coalesce(F.sum(F.when(F.col("busy") >= least, F.col("micros"))), F.lit(0)) / F.lit(6e7)

    return running.groupBy("Provider", "day").agg(
        F.sum("starts").alias("appointments"),
        F.max("busy").alias("peak"),
        minutes(1).alias("busy_minutes"),
        minutes(2).alias("overbooked_minutes"),
    )


def patient_recall(warehouse: DataFrame, clock: dt.datetime | None) -> DataFrame:
    """Patients with a completed visit up to ``clock`` and nothing booked after it:
    visits, the latest one's start, and appointments they missed."""
    now = wall_clock(clock) if clock else F.lit(None).cast("timestamp_ntz")
    status, past, ahead = F.col("ConfirmationStatus"), F.col("StartDate") <= now, F.col("StartDate") > now
    visit = past & (F.col("Done") == 1)
    booking = ahead & F.coalesce(~status.isin(*preset.FREED_STATUSES, preset.NO_SHOW_STATUS), F.lit(True))
    patients = warehouse.withColumn("PatientID", normalize_id("PatientID")).where(F.col("PatientID") != "").groupBy("PatientID")
    found = patients.agg(
        F.count_if(visit).alias("visits"),
        F.max(F.when(visit, F.col("StartDate"))).alias("last_visit"),
        F.count_if(past & (status == preset.NO_SHOW_STATUS)).alias("no_shows"),
        F.count_if(booking).alias("bookings"),
    )
    return found.where("visits > 0 AND bookings = 0").drop("bookings")


def missed_visits(warehouse: DataFrame) -> DataFrame:
    """Missed or called-off appointments with the patient's next one, if there is any.

    A next appointment starts later and wasn't called off or missed itself.  It is looked for
    within the start's month first and then among the first ones of later months, so that the
    record that many patients share is spread over its months.
    """
    month = F.trunc("StartDate", "month").alias("month")
    rows = warehouse.select("ID", normalize_id("PatientID").alias("PatientID"), "ConfirmationStatus", "StartDate", month)
    rows = rows.where("StartDate is not null and PatientID <> ''")
    stands = ~F.coalesce(F.col("ConfirmationStatus").isin(*preset.CALLED_OFF, preset.DELETED_STATUS), F.lit(False))
    visit = F.when(stands, F.struct("StartDate", "ID"))
    backwards = -F.unix_micros(F.col("StartDate").cast("timestamp"))
    later = Window.partitionBy("PatientID", "month").orderBy(backwards).rangeBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("PatientID", "month").agg(F.min(visit).alias("first"))
    after = Window.partitionBy("PatientID").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("PatientID", "month", F.min("first").over(after).alias("beyond"))
    missed = rows.withColumn("near", F.min(visit).over(later)).where(F.col("ConfirmationStatus").isin(*preset.CALLED_OFF))
    found = missed.join(months, ["PatientID", "month"]).withColumn("next", F.coalesce("near", "beyond"))
    days = F.datediff(F.to_date("next.StartDate"), F.to_date("StartDate"))
    return found.select(
        "ID", "PatientID", "ConfirmationStatus", "StartDate", F.col("next.ID").alias("next_ID"), F.col("next.StartDate").alias("next_start"), days.alias("days_until")
    )
