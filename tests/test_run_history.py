"""Changes between runs, request slices and output rules, on made-up rows with results worked out by hand."""

import datetime as dt

from rows import extract_df, ledger_df, window_run

from tablesync.operators import history, quality, reconcile
from tablesync.schema import RUNS_SCHEMA
from tablesync.sources.runs import date_slices

DAY = {1: dt.datetime(2025, 10, 10, 18), 2: dt.datetime(2025, 10, 11, 18), 3: dt.datetime(2025, 10, 12, 18), 4: dt.datetime(2025, 10, 13, 18)}


def runs_df(spark, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in RUNS_SCHEMA) for row in rows], RUNS_SCHEMA)


def four_runs(spark):
    """Run 3 failed, so runs 2 and 4 follow each other."""
    fixed = {"months_back": 1, "months_forward": 2, "slice_days": 8}
    return runs_df(spark, [{"extract_id": k, "as_of": day, "status": "failed" if k == 3 else "succeeded", **fixed} for k, day in DAY.items()])


def landed(spark):
    def row(run, key, status, modified="2025-10-01T08:00:00", late=dt.timedelta(0)):
        return {"extract_id": run, "ID": key, "ConfirmationStatus": status, "LastModifiedDate": modified, "landed_at": DAY[run] + dt.timedelta(minutes=5) + late}

    return extract_df(
        spark,
        [
            row(1, "same", "roomed"),
            row(2, "same", " Roomed "),
            row(4, "same", "ROOMED"),
            row(1, "7.0", "roomed"),
            row(2, "7", "billed"),
            row(4, "7", "billed", "2025-10-12T09:00:00"),
            row(1, "back", None),
            row(4, "back", None),
            row(3, "failed only", "roomed", late=dt.timedelta(days=1)),
            row(4, "last", "roomed", late=dt.timedelta(days=9)),
        ],
    )


def test_changes_between_succeeded_runs(spark):
    found = history.run_changes(landed(spark), four_runs(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, "7", "changed"), (1, 2, "back", "gone"), (2, 4, "7", "changed"), (2, 4, "back", "new"), (2, 4, "last", "new")]


def test_status_transitions_count_keys_of_both_runs(spark):
    found = history.status_transitions(landed(spark), four_runs(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, "Roomed", "Billed", 1), (1, 2, "Roomed", "Roomed", 1), (2, 4, "Billed", "Billed", 1), (2, 4, "Roomed", "Roomed", 1)]


def test_rows_landed_after_the_next_run_began_are_late(spark):
    (found,) = history.late_arrivals(landed(spark), four_runs(spark)).collect()
    assert (found["extract_id"], found["ID"], found["next_run"]) == (3, "failed only", 4)


def test_outcome_of_every_key(spark):
    extract = extract_df(spark, [{"ID": "1"}, {"ID": "2.0"}, {"ID": None}])
    ledger = ledger_df(
        spark,
        [
            {"ID": " 2 ", "StartDate": "01/05/2020 08:00:00"},
            {"ID": "3", "StartDate": "01/05/2020 08:00:00"},
            {"ID": "3", "StartDate": "12/10/2025 00:00:00"},
            {"ID": "4", "StartDate": "12/10/2025 00:00:01"},
            {"ID": "5", "StartDate": "soon"},
        ],
    )
    found = reconcile.key_outcomes(ledger, extract, window_run()).collect()
    assert sorted(map(tuple, found)) == [("1", "inserted"), ("2", "coalesced"), ("3", "tombstoned")]


def test_slices_cover_the_window(spark):
    run = {"extract_id": 9, "as_of": dt.datetime(2025, 3, 31, 23, 30), "status": "failed", "months_back": 1, "months_forward": 1, "slice_days": 30}
    found = date_slices(runs_df(spark, [run])).collect()
    days = [dt.date(2025, 2, 28), dt.date(2025, 3, 30), dt.date(2025, 4, 29), dt.date(2025, 5, 29)]
    assert sorted(map(tuple, found)) == [(9, k, days[k], days[k + 1]) for k in range(3)]


def test_every_output_rule_counts_its_violations(spark):
    start = dt.datetime(2025, 10, 14, 9)
    rows = [
        (1, 10, 0.5, "10/10-10/16/25", start),
        (None, 10, None, None, None),
        (2, 13, -0.5, "10/10-10/16/25\n", start),
        (0, None, 0.0, "10/10-10/16/2025", start),
    ]
    df = spark.createDataFrame(rows, "Done int, Month int, Time double, WeekDate string, StartDate timestamp_ntz")
    found = {r["rule"]: r["violations"] for r in quality.validate_rules(df).collect()}
    assert found == {"done_domain": 2, "month_range": 1, "time_negative": 1, "weekdate_format": 2, "month_matches_start": 2}
    assert {r["violations"] for r in quality.validate_rules(df.limit(0)).collect()} == {0}
