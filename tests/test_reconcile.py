"""Reconciliation scenarios (tombstones, window bounds, revival, dirty keys) and the delta."""

from pyspark.sql import functions as F
from rows import extract_df, insurers_df, ledger_df, master_df, patients_df, window_run

from tablesync.operators import reconcile
from tablesync.plans import snapshot
from tablesync.schema import EXPORT_COLUMNS

EXTRACT_ROW = {
    "ID": "70311",
    "ConfirmationStatus": "roomed",
    "PatientID": "4102",
    "AppointmentReason1": "skin check",
    "StartDate": "2025-10-14T13:20:00",
    "EndDate": "2025-10-14T13:50:00",
    "CreatedDate": "2025-09-29T16:41:00",
    "LastModifiedDate": "2025-10-09T11:02:00",
}


def stored(**kw):
    row = {
        "ID": "70311",
        "ConfirmationStatus": "Roomed",
        "PatientID": "4102",
        "StartDate": "10/14/2025 13:20:00",
        "EndDate": "10/14/2025 13:50:00",
        "AppointmentReason1": "Skin Check",
    }
    row.update(kw)
    return row


def lookups(spark):
    return snapshot.Lookups.load(master_df(spark), patients_df(spark), insurers_df(spark))


def snap(spark, ledger_rows, extract_rows=(EXTRACT_ROW,)):
    ex = extract_df(spark, list(extract_rows))
    led = ledger_df(spark, ledger_rows)
    return snapshot.reconcile_snapshot(ex, led, window_run(), lookups(spark))


def by_id(df):
    return {r.ID: r for r in df.collect()}


def test_lost_rows_of_the_window_become_deleted(spark):
    lost = stored(ID="70488", ConfirmationStatus="Discharged", StartDate="11/03/2025 08:00:00", EndDate="11/03/2025 09:30:00", Done="1", Time="1.5")
    later = stored(ID="70512", StartDate="12/24/2025 08:00:00")
    paid = stored(ID="70533", PatientID="4103", PatientCasePayerScenario="Self Pay Plan", StartDate="9/10/2025")
    rows = by_id(snap(spark, [lost, later, paid]))
    assert set(rows) == {"70311", "70488", "70533"}
    seen = {k: (r.ConfirmationStatus, r.Done, r.Time, r.PatientCaseName, r.CaseNameID) for k, r in rows.items()}
    assert seen["70311"] == ("Roomed", 0, 0.0, "Harbor Mutual", "3100") and rows["70311"].Service == "Dermatology"
    assert seen["70488"] == ("Deleted", 0, 0.0, "Harbor Mutual", "3100")
    assert seen["70533"] == ("Deleted", 0, 0.0, "Selfpay", "3900")


def test_null_in_extract_keeps_stored_value(spark):
    ex = dict(EXTRACT_ROW, ServiceLocationName="", Provider=None)
    rows = by_id(snap(spark, [stored(ServiceLocationName="Quay Street", Provider="Dr. Ilse Moor")], [ex]))
    assert (rows["70311"].ServiceLocationName, rows["70311"].Provider) == ("Quay Street", "Dr. Ilse Moor")


def test_rescheduled_into_window_matches_and_revives(spark):
    rows = by_id(snap(spark, [stored(StartDate="03/19/2026 10:00:00", ConfirmationStatus="Deleted")]))
    assert rows["70311"].ConfirmationStatus == "Roomed"
    assert rows["70311"].StartDate.month == 10


def test_dirty_keys_match_after_normalization(spark):
    ex = dict(EXTRACT_ROW, ID=" 70311.0 ")
    rows = by_id(snap(spark, [stored(ID="70311.00")], [ex]))
    assert set(rows) == {"70311"} and rows["70311"].ConfirmationStatus == "Roomed"


def test_unparseable_stored_start_is_never_a_tombstone(spark):
    rows = by_id(snap(spark, [stored(), stored(ID="5", StartDate="TBD")]))
    assert set(rows) == {"70311"}


def test_window_bounds_are_inclusive(spark):
    led = ledger_df(spark, [stored(ID="a", StartDate="09/10/2025"), stored(ID="b", StartDate="12/10/2025 00:00:00"), stored(ID="c", StartDate="12/10/2025 00:00:01")])
    got = sorted(r.ID for r in reconcile.filter_window(led, window_run()).collect())
    assert got == ["a", "b"]


def test_delta_only_changed_keys_then_empty(spark):
    lk = lookups(spark)
    run = window_run()
    ex = extract_df(spark, [EXTRACT_ROW, dict(EXTRACT_ROW, ID="2", ConfirmationStatus="Discharged")])
    first = snapshot.reconcile_snapshot(ex, ledger_df(spark, []), run, lk)
    from tablesync.plans.sync import to_ledger_text

    text = to_ledger_text(first.select(*EXPORT_COLUMNS))
    ledger_rows = [dict(r.asDict(), _ord=i + 2) for i, r in enumerate(text.collect())]
    changed = [dict(r) for r in ledger_rows]
    for r in changed:
        if r["ID"] == "2":
            r["ConfirmationStatus"] = "Scheduled"
    delta = snapshot.detect_delta(snapshot.reconcile_snapshot(ex, ledger_df(spark, changed), run, lk))
    assert [(r.ID, r.change) for r in delta.collect()] == [("2", "changed")]
    again = snapshot.detect_delta(snapshot.reconcile_snapshot(ex, ledger_df(spark, ledger_rows), run, lk))
    assert again.count() == 0


def test_change_only_in_case_id_counts_for_the_ledger(spark):
    lk = lookups(spark)
    ex = extract_df(spark, [EXTRACT_ROW])
    first = snapshot.reconcile_snapshot(ex, ledger_df(spark, []), window_run(), lk)
    from tablesync.plans.sync import to_ledger_text

    rows = [dict(r.asDict(), _ord=2) for r in to_ledger_text(first.select(*EXPORT_COLUMNS)).collect()]
    rows[0]["CaseNameID"] = "555"
    delta = snapshot.detect_delta(snapshot.reconcile_snapshot(ex, ledger_df(spark, rows), window_run(), lk))
    assert [r.CaseNameID for r in delta.collect()] == ["3100"]


def test_duplicate_ledger_keys_give_one_row(spark):
    rows = snap(spark, [stored(_ord=5, ConfirmationStatus="Old"), stored(_ord=9)])
    assert rows.where(F.col("ID") == "70311").count() == 1


def test_reconcile_plan_has_no_python(spark):
    plan = snap(spark, [stored()])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_stored_rows_are_finished_for_export(spark):
    kept = {"Service": "Stored Service", "WeekDate": "10/10-10/16/25", "Done": "0", "Time": "9", "CaseNameID": "77"}
    ledger = [
        stored(ID="1", ConfirmationStatus="Discharged", **kept),
        stored(ID="2", ConfirmationStatus="check-out", PatientCaseName="-", **kept),
        stored(ID="3", ConfirmationStatus="Check-Out", PatientCaseName="Unknown Plan", **kept),
        stored(ID="4", ConfirmationStatus="Discharged", **kept),
        stored(ID="4", ConfirmationStatus="Billed", PatientCasePayerScenario="Self pay", **{**kept, "EndDate": "10/14/2025 15:35:00"}),
        stored(ID="5", ConfirmationStatus="Deleted", PatientID="4103", **kept),
    ]
    rows = snapshot.ledger_side(ledger_df(spark, ledger), None).withColumns({"in_extract": F.col("ID") != "3", "in_ledger": F.lit(True)})
    found = snapshot.finalize_export(rows, lookups(spark)).collect()
    assert {r["ID"]: (r["ConfirmationStatus"], r["Done"], r["Time"], r["PatientCaseName"], r["CaseNameID"]) for r in found} == {
        "1": ("Discharged", 1, 0.5, "Harbor Mutual", "3100"),
        "2": ("check-out", 0, 0.0, "Selfpay", "3900"),
        "3": ("Deleted", 0, 0.0, "Unknown Plan", None),
        "4": ("Billed", 1, 2.25, "Selfpay", "3900"),
        "5": ("Deleted", 0, 0.0, "Pinecrest Health", "3200"),
    }
    assert len(found) == 5
    assert {(r["Service"], r["WeekDate"]) for r in found} == {("Stored Service", "10/10-10/16/25")}


def test_untouched_rows_are_left_out_however_many_appointments_moved(spark):
    moved = spark.range(200_001).select(F.col("id").cast("string").alias("ID"))
    far = F.lit("01/02/2020 09:00:00").alias("StartDate")
    others = spark.createDataFrame([("untouched", "01/02/2020 09:00:00"), ("inside", "10/15/2025 09:00:00"), (None, None)], "ID string, StartDate string")
    found = {r.ID for r in reconcile.touched_rows(moved.select("ID", far).unionByName(others), moved, window_run()).select("ID").collect()}
    assert found == {*map(str, range(200_001)), "inside"}
