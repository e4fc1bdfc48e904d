"""Small cases in which a near miss would give a wrong row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesync.functions.dates import parse_timestamp
from tablesync.operators.approx import approx_duration_quantiles
from tablesync.operators.history import next_runs
from tablesync.operators.lookups import patient_number
from tablesync.operators.reports import orphan_patients
from tablesync.plans.sync import read_run
from tablesync.sources.runs import resolve_run
from tablesync.sources.tables import Tables


def test_patient_numbers_above_double_precision_stay_apart(spark):
    rows = spark.createDataFrame([("9007199254740993",), ("100000007.0",), ("12.5",), ("x",), (None,)], "PatientID string")
    assert [r[0] for r in rows.select(patient_number()).collect()] == [9007199254740993, 100000007, None, None, None]


def test_fractional_reference_matches_no_patient(spark):
    extract = spark.createDataFrame([("12.5",), ("12",), ("12.0",), ("13",)], "PatientID string")
    patients = spark.createDataFrame([(12,)], "ID long")
    assert sorted(tuple(r) for r in orphan_patients(extract, patients).collect()) == [(12, 1), (13, 1)]


def test_quantile_is_a_duration_of_the_group(spark):
    start = dt.datetime(2026, 3, 1, 9)
    rows = spark.createDataFrame([("A", start, start + dt.timedelta(minutes=31))], "ServiceLocationName string, StartDate timestamp, EndDate timestamp")
    assert approx_duration_quantiles(rows).first()["p50"] == 31.0


@pytest.mark.parametrize(("text", "hour"), [("2026-03-18 14", None), ("2026-03-18T14:05", 14), ("2026-03-18 14:05:06", 14), ("2026-03-18", 0)])
def test_an_hour_needs_minutes(spark, text, hour):
    parsed = spark.createDataFrame([(text,)], "t string").select(F.hour(parse_timestamp("t"))).first()[0]
    assert parsed == hour


def test_next_run_has_a_later_clock(spark):
    at = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(1, at), (2, at), (3, at + dt.timedelta(hours=6))], "extract_id long, as_of timestamp")
    assert {r.extract_id: r.next_run for r in next_runs(runs).collect()} == {1: 3, 2: 3, 3: None}


def test_a_row_of_an_unplanned_slice_is_read(spark, small):
    t = Tables(spark, small)
    run = resolve_run(t.extract_runs, t.appointment_extract)
    rows = t.appointment_extract
    odd = rows.where(F.col("extract_id") == run.extract_id).limit(1).withColumn("slice_start", F.lit("unplanned"))
    assert read_run(rows.unionByName(odd), run).where("slice_start = 'unplanned'").count() == 1
