"""The newest row of each key, on made-up rows with results worked out by hand."""

import datetime as dt

from tablesync.operators.dedupe import latest_per_key


def test_newest_row_of_each_key(spark):
    old, new = dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 2)
    rows = [
        ("modified", 2, old, new, "a", new),
        ("modified", 1, new, old, "b", old),
        ("start", 2, None, old, "a", new),
        ("start", 1, None, new, "b", old),
        ("null start", 2, new, None, "a", new),
        ("null start", 1, new, old, "b", old),
        ("run", 1, new, new, "a", new),
        ("run", 2, new, new, "b", old),
        ("landed", 1, new, new, "a", old),
        ("landed", 1, new, new, "b", new),
        ("repeated", 1, None, None, None, None),
        ("repeated", 1, None, None, None, None),
    ]
    fields = "ID string, extract_id long, LastModifiedDate timestamp_ntz, StartDate timestamp_ntz, ConfirmationStatus string, landed_at timestamp"
    found = latest_per_key(spark.createDataFrame(rows, fields)).collect()
    assert len(found) == 6
    assert {r["ID"]: r["ConfirmationStatus"] for r in found} == {"modified": "b", "start": "b", "null start": "b", "run": "b", "landed": "b", "repeated": None}
