"""Reports, restating, typing and the sync from API pages on worked examples.  All
values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from rows import extract_df, insurers_df, master_df, patients_df

from tablesync.functions.render import row_hash
from tablesync.operators import cleaning, history, quality, reports
from tablesync.operators.lookups import load_done_catalog, load_service_lookup
from tablesync.plans import snapshot, sync
from tablesync.schema import EXPORT_COLUMNS, WAREHOUSE_SCHEMA
from tablesync.sources.runs import resolve_run
from tablesync.sources.tables import Tables


def at(day, hour, minute=0):
    return dt.datetime(2025, 10, day, hour, minute)


def warehouse(spark, rows):
    df = spark.createDataFrame([tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows], WAREHOUSE_SCHEMA)
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["CreatedDate", "LastModifiedDate", "StartDate", "EndDate"]})


def test_overbooking_counts_each_moment_once(spark):
    times = [(at(6, 9), at(6, 10)), (at(6, 9, 30), at(6, 10, 30)), (at(6, 9, 45), at(6, 10)), (at(6, 10, 30), at(6, 11)), (at(7, 23, 30), at(8, 0, 30)), (at(7, 8), at(7, 8))]
    rows = [{"ID": str(k), "Provider": "Dr. Ilse Moor", "StartDate": a, "EndDate": b} for k, (a, b) in enumerate(times)]
    rows += [dict(rows[0], ID="x", ConfirmationStatus="Cancelled"), dict(rows[0], ID="y", Provider=None)]
    found = {r.day.day: tuple(r)[2:] for r in reports.provider_overbooking(warehouse(spark, rows)).collect()}
    assert found == {6: (4, 3, 120.0, 30.0), 7: (1, 1, 60.0, 0.0)}


def test_recall_lists_seen_patients_without_a_booking(spark):
    seen, ahead = {"Done": 1, "StartDate": at(1, 9)}, {"Done": 0, "StartDate": at(20, 9)}
    rows = [
        {"PatientID": "1.0", **seen}, {"PatientID": "1", "Done": 1, "StartDate": at(3, 9)}, {"PatientID": "1", "ConfirmationStatus": "Cancelled", **ahead},
        {"PatientID": "1", "ConfirmationStatus": "No-Show", "StartDate": at(2, 9)}, {"PatientID": "2", **seen}, {"PatientID": "2", **ahead},
        {"PatientID": "3", "Done": 1}, {"PatientID": None, **seen}, {"PatientID": " ", **seen},
    ]
    df = warehouse(spark, [dict(r, ID=str(k)) for k, r in enumerate(rows)])
    assert [tuple(r) for r in reports.patient_recall(df, at(10, 18)).collect()] == [("1", 2, at(3, 9), 1)]
    assert reports.patient_recall(df, None).count() == 0


def test_run_quality_counts_every_rule(spark):
    good = {"ID": "1", "ConfirmationStatus": "Roomed", "StartDate": "10/6/2025", "EndDate": "10/7/2025", "CreatedDate": "2025-10-01", "LastModifiedDate": "2025-10-01"}
    rows = [good, good, dict(good, ID="2", ConfirmationStatus="lost", CreatedDate="soon"), dict(good, ID="3", ConfirmationStatus="LOST ", EndDate="10/5/2025")]
    found = quality.run_quality(extract_df(spark, rows), load_service_lookup(master_df(spark)), load_done_catalog(master_df(spark))).collect()
    assert len(found) == 11 and {r.rule: r.violations for r in found if r.violations} == {"unparsed_created": 1, "negative_durations": 1, "unmapped_statuses": 1}


def test_restating_uses_new_lookups_and_settles(spark):
    rows = [
        {"ID": "1", "ConfirmationStatus": "Discharged", "AppointmentReason1": "Cast Removal", "PatientID": "4103", "StartDate": at(6, 9), "EndDate": at(6, 10, 30), "Month": 3},
        {"ID": "2", "ConfirmationStatus": "Deleted", "Service": "Kept", "PatientCaseName": "-", "Done": 1, "Time": 2.0},
    ]
    lookups = snapshot.Lookups.load(master_df(spark), patients_df(spark), insurers_df(spark))
    once = snapshot.restate_history(warehouse(spark, rows), lookups)
    one, two = once.orderBy("ID").collect()
    assert (one.Service, one.Done, one.Time, one.Month, one.PatientCaseName, one.CaseNameID) == ("Orthopedics", 1, 1.5, 10, "Pinecrest Health", "3200")
    assert (two.Service, two.Done, two.Time, two.PatientCaseName, two.CaseNameID) == ("Kept", 0, 0.0, "Selfpay", "3900")
    assert snapshot.restate_history(once, lookups).orderBy("ID").collect() == [one, two]


def test_row_hash_tells_columns_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", "x"), (None, "x"), ("x", None), ("AB", "c")], "a string, b string")
    found = [r[0] for r in df.select(row_hash([("a", StringType()), ("b", StringType())])).collect()]
    assert found[2] == found[3] and len(set(found)) == 5


def test_contract_types_a_text_table(spark):
    contract = '{"columns": [{"name": "n", "target_type": "integer_nullable"}, {"name": "d", "target_type": "date"}, {"name": "gone", "target_type": "float"}]}'
    df = spark.createDataFrame([("9007199254740993", "10/6/2025 9:00:00"), ("10.0", "2/30/2025"), ("1.5", None)], "n string, d string")
    assert [tuple(r) for r in cleaning.cast_to_schema(df, cleaning.contract_schema(contract)).collect()] == [(9007199254740993, dt.date(2025, 10, 6)), (10, None), (None, None)]
    with pytest.raises(ValueError, match="'n'"):
        cleaning.contract_schema('{"columns": [{"name": "n", "target_type": "money"}]}')


def test_history_of_a_key_that_vanishes_and_returns(spark):
    runs = spark.createDataFrame(
        [(k, at(k, 6), 1, 2, 8, "failed" if k == 3 else "succeeded", None) for k in range(1, 7)],
        "extract_id long, as_of timestamp, months_back int, months_forward int, slice_days int, status string, finished_at timestamp",
    )
    states = {1: "roomed", 2: None, 3: "billed", 5: "Roomed"}  # run 4 holds only the other key, run 6 nothing
    rows = [{"ID": "7", "ConfirmationStatus": s, "extract_id": k} for k, s in states.items()] + [{"ID": "8", "ConfirmationStatus": "Billed", "extract_id": k} for k in (4, 5)]
    found = sorted(tuple(r) for r in history.change_history(extract_df(spark, rows), runs).collect())
    assert found == [("7", at(1, 6), at(2, 6), "Roomed"), ("7", at(2, 6), at(4, 6), None), ("7", at(5, 6), None, "Roomed"), ("8", at(4, 6), None, "Billed")]


def test_sync_from_pages(spark, small):
    t = Tables(spark, small)
    lookups = snapshot.Lookups.load(t.service_master, t.patients, t.insurers)
    run = resolve_run(t.extract_runs, t.api_responses)
    pages = t.api_responses
    twice = pages.union(pages.withColumn("request_id", F.col("request_id") + 1000))

    def after(responses, ledger, warehouse):
        landed = sync.land_responses(spark, responses, t.extract_runs, run)
        return sync.sync_run(spark, landed, t.extract_runs, ledger, warehouse, lookups, run=run)

    first, second = after(pages, t.appointment_ledger, t.warehouse_target), after(twice, t.appointment_ledger, t.warehouse_target)
    assert first.ledger.select(EXPORT_COLUMNS).exceptAll(second.ledger.select(EXPORT_COLUMNS)).isEmpty()
    again = after(pages, first.ledger, first.warehouse)
    assert first.ledger_path and again.ledger_path is None and again.warehouse_path is None
    gone = pages.first().slice_start
    with pytest.raises(sync.RunFailed, match="no page"):
        sync.land_responses(spark, pages.where(F.col("slice_start") != gone), t.extract_runs, run)
