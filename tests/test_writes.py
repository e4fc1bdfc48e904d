"""Sinks, merges and upserts: round trips, guards and idempotence."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.config import shared_dir
from tablesync.operators import merge
from tablesync.operators.lookups import Checked
from tablesync.operators.reconcile import filter_recent
from tablesync.sinks import tables as sinks
from rows import ledger_df, window_run


def test_upsert_plan(spark):
    stored = spark.createDataFrame([("1", "Old", 2)], "ID string, ConfirmationStatus string, _ord long")
    incoming = spark.createDataFrame([("1", "Updated"), ("2", "New")], "ID string, ConfirmationStatus string")
    got = sorted((r.ID, r.action, r.target_ord) for r in merge.split_upsert(incoming, stored).collect())
    assert got == [("1", "update", 2), ("2", "append", None)]


def test_upsert_without_key_column_appends(spark):
    stored = spark.createDataFrame([("Old", 2)], "ConfirmationStatus string, _ord long")
    incoming = spark.createDataFrame([("1", "Updated")], "ID string, ConfirmationStatus string")
    assert [r.action for r in merge.split_upsert(incoming, stored).collect()] == ["append"]


def test_upsert_rows_collapses_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("1", "Old", 2), ("1.0", "Older", 3), ("", "blank", 4), ("3", "Keep", 5)], "ID string, ConfirmationStatus string, _ord long"
    )
    incoming = spark.createDataFrame([("1", "Updated"), ("2", "New")], "ID string, ConfirmationStatus string")
    cols = ["ID", "ConfirmationStatus"]
    once = merge.upsert_rows(stored, incoming, columns=cols)
    got = sorted((r._ord or 0, r.ID, r.ConfirmationStatus) for r in once.collect())
    assert got == [(0, "2", "New"), (2, "1", "Updated"), (4, "", "blank"), (5, "3", "Keep")]
    twice = merge.upsert_rows(once, incoming, columns=cols)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    empty = merge.upsert_rows(stored, incoming.limit(0), columns=cols)
    assert sorted(map(tuple, empty.collect()), key=str) == sorted(map(tuple, stored.select("_ord", *cols).collect()), key=str)


def test_upsert_requires_key(spark):
    stored = spark.createDataFrame([("x", 1)], "ConfirmationStatus string, _ord long")
    incoming = spark.createDataFrame([("1", "y")], "ID string, ConfirmationStatus string")
    with pytest.raises(ValueError):
        merge.upsert_rows(stored, incoming)


def test_merge_updates_inserts_and_ignores_case_id_only(spark):
    schema = "ID string, ConfirmationStatus string, PatientCaseID string, CaseNameID string, Done int"
    target = spark.createDataFrame([("1", "Old", "a", "x", 0), ("2", "Same", "b", "y", 1), ("3", None, "c", "z", 1)], schema)
    source = spark.createDataFrame([("1", "New", "a", "x", 1), ("2", "Same", "CHANGED", "CHANGED", 1), ("3", "", "c", "z", 1), ("4", "Ins", None, None, 0)], schema)
    compare = ["ConfirmationStatus", "Done"]
    merged = merge.merge_changed(source, target, compare=compare, with_action=True)
    got = {r.ID: (r.ConfirmationStatus, r.PatientCaseID, r._action) for r in merged.collect()}
    assert got == {"1": ("New", "a", "update"), "2": ("Same", "b", "keep"), "3": (None, "c", "keep"), "4": ("Ins", None, "insert")}
    again = merge.merge_changed(source, merged.drop("_action"), compare=compare, with_action=True)
    assert {r._action for r in again.collect()} == {"keep"}


def test_update_columns(spark):
    stored = spark.createDataFrame(
        [("1", "Old", "0", "S", 2), ("1.0", "Old", "0", "S", 3), ("", "x", "0", "S", 4), ("9", "Keep", "0", "S", 5)],
        "ID string, ConfirmationStatus string, Done string, Service string, _ord long",
    )
    source = spark.createDataFrame([("1", "New", "1", "T")], "ID string, ConfirmationStatus string, Done string, Service string")
    out = merge.update_columns(stored, source, include=["ConfirmationStatus", "Done", "Service", "Missing"], exclude=["Service"])
    got = sorted((r._ord, r.ConfirmationStatus, r.Done, r.Service) for r in out.collect())
    assert got == [(2, "New", "1", "S"), (3, "New", "1", "S"), (4, "x", "0", "S"), (5, "Keep", "0", "S")]


def test_recent_filter_bounds_and_guard(spark):
    run = window_run(as_of=dt.datetime(2026, 3, 1, 18))
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 19, 0, 0),), (dt.datetime(2026, 2, 18, 23, 59),), (dt.datetime(2026, 3, 2, 0, 0),), (dt.datetime(2026, 3, 2, 0, 0, 1),), (None,)],
        "LastModifiedDate timestamp_ntz",
    )
    assert filter_recent(df, run, 10).count() == 2
    assert filter_recent(df, run, None).count() == 5
    with pytest.raises(ValueError):
        filter_recent(df.withColumnRenamed("LastModifiedDate", "x"), run, 10)


def test_write_table_modes(spark):
    location = shared_dir(spark, "test-staging")
    ns = "t_" + uuid.uuid4().hex[:8]
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 1, 2, 3, 456789))], "a long, t timestamp_ntz")
    with pytest.raises(ValueError):
        sinks.write_table(df, f"{ns}.staging")
    sinks.create_namespace(spark, ns, location)
    back = sinks.write_table(df, f"{ns}.staging", mode="replace")
    assert back.collect() == df.collect()
    sinks.write_table(df, f"{ns}.staging", mode="replace")
    assert spark.table(f"{ns}.staging").count() == 1
    sinks.write_table(df, f"{ns}.staging", mode="append")
    assert spark.table(f"{ns}.staging").count() == 2
    with pytest.raises(Exception):
        sinks.write_table(df, f"{ns}.staging", mode="fail")


def test_text_export_round_trip(spark):
    # Made-up values with quotes, a line break and surrounding spaces.
    df = spark.createDataFrame([("1", ' say "hi"\nthen ', "José ´"), ("2", "", None)], "ID string, a string, b string")
    out = shared_dir(spark, "test-export")
    sinks.export_text_files(df, out)
    back = sinks.read_text_files(spark, out, df.columns)
    got = sorted((r.ID, r.a or "", r.b or "") for r in back.collect())
    assert got == [("1", ' say "hi"\nthen ', "José ´"), ("2", "", "")]
    first_line = spark.read.text(sinks.exported_folder(spark, out)).where(F.col("value").startswith("ID")).count()
    assert first_line >= 1


def test_scan_records_numbers_rows_from_two(spark):
    from tablesync.sources.ledger import scan_records

    # Made-up sheet rows.
    df = spark.createDataFrame([(str(i), f"v{i}") for i in range(50)], "ID string, v string").coalesce(1)
    out = shared_dir(spark, "test-records")
    sinks.export_text_files(df, out)
    back = scan_records(spark, sinks.exported_folder(spark, out), ["ID", "v"])
    got = sorted((r._ord, r.ID) for r in back.collect())
    assert [o for o, _ in got] == list(range(2, 52))
    assert [int(i) for _, i in got] == list(range(50))


def test_files_of_different_sizes_count_as_one_sheet(spark):
    from tablesync.sources.ledger import scan_records

    # Made-up cells with line breaks, so that no file can be split.
    out = shared_dir(spark, "test-sheets")
    start = 0
    for number, size in enumerate((3, 400, 20)):
        rows = [(str(start + i), f'"{i}",\n {number} ') for i in range(size)]
        spark.createDataFrame(rows, "ID string, v string").coalesce(1).write.options(**sinks.CSV_OPTIONS).csv(f"{out}/{number}")
        start += size
    back = sorted((r._ord, int(r.ID)) for r in scan_records(spark, f"{out}/*", ["ID", "v"]).collect())
    assert back == [(i + 2, i) for i in range(start)]


def test_any_process_can_replace_an_export(spark):
    df = spark.createDataFrame([("1", "a")], "ID string, v string")
    out = shared_dir(spark, "test-replaced")
    sinks.export_text_files(df, out)
    before = sinks.exported_folder(spark, out)
    with pytest.raises(ValueError):
        sinks.export_text_files(df, out)
    # Only the path is known here, as in a process that didn't write the export.
    sinks.export_text_files(df.union(df), out, replace=True)
    assert sinks.read_text_files(spark, out, df.columns).count() == 2
    assert spark.read.option("header", "true").csv(before).count() == 1  # stays for readers under way


def test_keys_of_white_space_match_nothing(spark):
    stored = spark.createDataFrame([("  ", "kept", 2)], "ID string, ConfirmationStatus string, _ord long")
    source = spark.createDataFrame([(" ", "new")], "ID string, ConfirmationStatus string")
    found = merge.upsert_rows(stored, source, columns=["ID", "ConfirmationStatus"]).collect()
    assert sorted(r.ConfirmationStatus for r in found) == ["kept", "new"]


def test_month_partitioned_merge_equals_full_merge(spark, small):
    from tablesync.plans import sync
    from tablesync.schema import EXPORT_COLUMNS
    from tablesync.sources.ledger import scan_ledger
    from tablesync.sources.tables import Tables

    t = Tables(spark, small)
    source = merge.latest_source_rows(scan_ledger(t.appointment_ledger)).drop("_ord")
    # Keep rows starting in the forward window, as a delta would: few months are touched.
    source = source.where(F.col("StartDate") >= F.lit(dt.datetime(2026, 4, 1)))
    target = t.warehouse_target
    full = sync.to_warehouse_types(
        merge.merge_changed(source, target.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["CreatedDate", "LastModifiedDate", "StartDate", "EndDate"]}))
    )
    location = shared_dir(spark, "test-months")
    ns = "m_" + uuid.uuid4().hex[:8]
    sinks.create_namespace(spark, ns, location)
    table = f"{ns}.warehouse"
    sync.create_month_partitioned(spark, target, table)
    all_months = spark.table(table).select("start_month").distinct().count()
    touched = sync.merge_into_month_partitions(spark, source, table, f"{location}/staging")
    assert 0 < len(touched) < all_months
    got = sorted(map(tuple, spark.table(table).select(*EXPORT_COLUMNS).collect()), key=str)
    want = sorted(map(tuple, full.select(*EXPORT_COLUMNS).collect()), key=str)
    assert got == want


def unmatched_together(df):
    """IDs of the rows that the made-up source doesn't match, grouped by partition."""
    groups = df.where("ID not in ('7', 'new')").groupBy(F.spark_partition_id()).agg(F.sort_array(F.collect_list("ID")).alias("ids"))
    return sorted(r.ids for r in groups.collect())


def spread_ledger(spark):
    rows = [{"ID": str(i), "ConfirmationStatus": "Scheduled"} for i in range(60)]
    return ledger_df(spark, rows).repartition(3, "_ord").localCheckpoint()


def test_merge_does_not_shuffle_rows_that_no_source_row_matches(spark):
    source = ledger_df(spark, [{"ID": i, "ConfirmationStatus": "Confirmed"} for i in ("7", "new")]).drop("_ord")
    target = spread_ledger(spark).drop("_ord")
    merged = merge.merge_stored(source, target)
    plain = merge.merge_changed(source, target, with_action=True)
    assert sorted(merged.collect(), key=str) == sorted(plain.collect(), key=str)
    assert unmatched_together(merged) == unmatched_together(target)


def test_upsert_of_many_keys_does_not_shuffle_rows_that_none_matches(spark, monkeypatch):
    source = ledger_df(spark, [{"ID": i, "ConfirmationStatus": "Confirmed"} for i in ("7", "new")]).drop("_ord")
    stored = spread_ledger(spark)
    few = sorted(merge.upsert_rows(stored, source).collect(), key=str)
    monkeypatch.setattr(merge, "check_size", lambda keys: Checked(keys, False))
    many = merge.upsert_rows(stored, source)
    assert sorted(many.collect(), key=str) == few
    assert unmatched_together(many) == unmatched_together(stored)
