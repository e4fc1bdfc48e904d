"""The ledger as base and change sets, and audits by checksums, on small made-up rows."""

import os
import time

from pyspark.sql import functions as F
from rows import extract_df, insurers_df, ledger_df, master_df, patients_df, window_run

from tablesync.config import shared_dir
from tablesync.operators import audit, reconcile
from tablesync.plans.ledger_log import LedgerLog
from tablesync.plans.snapshot import Lookups, detect_delta, find_delta, reconcile_snapshot
from tablesync.schema import EXPORT_COLUMNS

START = "10/15/2025 09:00:00"


def found(df, columns=("_ord", "ID", "ConfirmationStatus")):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_changes_read_like_a_rewritten_ledger(spark):
    stored = [
        {"ID": "1", "ConfirmationStatus": "Scheduled", "StartDate": START},
        {"ID": "1.0", "ConfirmationStatus": "Old", "StartDate": START},
        {"ID": "2", "ConfirmationStatus": "Scheduled", "StartDate": START},
        {"ID": "", "ConfirmationStatus": ""},
        {"ID": "3", "ConfirmationStatus": "Scheduled", "StartDate": "01/02/2020 09:00:00"},
    ]
    lk = Lookups.load(master_df(spark), patients_df(spark), insurers_df(spark))
    run, out = window_run(), shared_dir(spark, "test-log")
    log = LedgerLog(ledger_df(spark, stored))
    one = log.add(extract_df(spark, [{"ID": "1", "ConfirmationStatus": "confirmed", "StartDate": START}, {"ID": "4", "ConfirmationStatus": "scheduled", "StartDate": START}]), run, lk, f"{out}/1")
    assert {r.ID: r.change for r in one.changes().collect()} == {"1": "changed", "2": "deleted", "4": "new"}
    two = one.add(extract_df(spark, [{"ID": "4", "ConfirmationStatus": "confirmed", "StartDate": START}]), run, lk, f"{out}/2")
    expected = [(2, "1", "Deleted"), (4, "2", "Deleted"), (5, "", ""), (6, "3", "Scheduled"), (None, "4", "Confirmed")]
    assert found(two.read()) == sorted(expected, key=str)

    compacted = two.compact(f"{out}/base")
    assert not compacted.change_sets
    assert found(compacted.read(), EXPORT_COLUMNS) == found(two.read(), EXPORT_COLUMNS)
    again = one.compact(f"{out}/base-1").add(extract_df(spark, [{"ID": "4", "ConfirmationStatus": "confirmed", "StartDate": START}]), run, lk, f"{out}/3")
    assert found(again.compact(f"{out}/base-2").read(), ["_ord", *EXPORT_COLUMNS]) == found(compacted.read(), ["_ord", *EXPORT_COLUMNS])


def test_a_sync_reads_base_and_changes_without_merging_them_first(spark):
    far = "01/02/2020 09:00:00"
    stored = [
        {"ID": "1", "ConfirmationStatus": "Scheduled", "StartDate": START, "PatientID": "4102"},
        {"ID": "1.0", "ConfirmationStatus": "Old", "StartDate": far},
        {"ID": "2", "ConfirmationStatus": "Scheduled", "StartDate": far, "PatientID": "4103.0"},
        {"ID": "3", "ConfirmationStatus": "Scheduled", "StartDate": START, "PatientCaseName": "-"},
        {"ID": " ", "ConfirmationStatus": "Scheduled", "StartDate": START},
        {"ID": "5", "ConfirmationStatus": "Scheduled", "StartDate": far},
    ]
    lk = Lookups.load(master_df(spark), patients_df(spark), insurers_df(spark))
    run, log = window_run(), LedgerLog(ledger_df(spark, stored))
    first = [{"ID": "2", "ConfirmationStatus": "confirmed", "StartDate": START}, {"ID": " ", "ConfirmationStatus": "confirmed", "StartDate": START}]
    second = [{"ID": "2", "ConfirmationStatus": "confirmed", "StartDate": far}, {"ID": "1", "ConfirmationStatus": "confirmed", "StartDate": START, "PatientID": "4102"}]
    log = log.add(extract_df(spark, first), run, lk, f"{shared_dir(spark, 'test-log')}/first")
    assert "Exchange" not in log.versions()._jdf.queryExecution().executedPlan().toString()
    extract = extract_df(spark, second)
    plain = detect_delta(reconcile_snapshot(extract, log.read(), run, lk))
    added = find_delta(extract, log.versions(), run, lk)
    assert found(added, [*EXPORT_COLUMNS, "change"]) == found(plain, [*EXPORT_COLUMNS, "change"])


def test_windows_do_not_depend_on_the_time_zone_of_the_machine(spark, monkeypatch):
    run = window_run()
    edge = ledger_df(spark, [{"ID": str(i), "StartDate": d} for i, d in enumerate(["09/09/2025 23:59:59", "09/10/2025 00:00:00", "12/10/2025 00:00:00", "12/10/2025 00:00:01"])])
    modified = spark.createDataFrame([("a", "2025-09-30 00:00:00"), ("b", "2025-09-29 23:59:59")], "ID string, m string").select("ID", F.col("m").cast("timestamp_ntz").alias("LastModifiedDate"))
    monkeypatch.setitem(os.environ, "TZ", "America/Los_Angeles")
    time.tzset()
    try:
        assert [r.ID for r in reconcile.filter_window(edge, run).collect()] == ["1", "2"]
        assert [r.ID for r in reconcile.filter_recent(modified, run).collect()] == ["a"]
    finally:
        monkeypatch.undo()
        time.tzset()


SIDE = "ID string, name string, n int, x double"


def test_audit_finds_exactly_the_differing_values(spark):
    same = [(f"k{i}", f"v{i}", i, i / 7) for i in range(500)]
    one = spark.createDataFrame([*same, ("a", None, 1, 1.0), ("b", "B", None, 2.0), ("c", "C", 3, None), ("only", "x", 1, 1.0)], SIDE)
    other = spark.createDataFrame([*same[::-1], ("a", "", 1, 1.0), ("b", "b", 0, 2.0), ("c", "C", 3, 1e7), ("new", "x", 1, 1.0)], SIDE)
    sums = audit.checksums(one), audit.checksums(other)
    ranges = audit.differing_ranges(*sums)
    assert 4 <= ranges.count() <= 5  # null and empty text are equal
    expected = {
        ("b", "name", "B", "b"),
        ("b", "n", "", "0"),
        ("c", "x", "", "10000000.0"),
        ("only", "ID", "only", None),
        ("new", "ID", None, "new"),
    }
    assert set(map(tuple, audit.differences(one, other, ranges).collect())) == expected
    assert set(map(tuple, audit.differences(one, other).collect())) == expected
    assert audit.differences(one, one, audit.differing_ranges(sums[0], sums[0])).isEmpty()


def test_checksums_follow_changes(spark):
    rows = spark.createDataFrame([(str(i), "v", i, 0.5) for i in range(100)], SIDE)
    gone, new = rows.where("n < 20"), rows.where("n < 15").withColumn("name", F.lit("w"))
    updated = audit.update_checksums(audit.checksums(rows), gone, new)
    expected = audit.checksums(rows.where("n >= 20").union(new))
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, expected.collect()))
