"""Whole-sync properties on the smallest tables: repeat runs, restarts, streams."""

import pytest
from pyspark.sql import functions as F

from tablesync.config import shared_dir
from tablesync.plans import snapshot, sync
from tablesync.schema import EXPORT_COLUMNS
from tablesync.sources import api
from tablesync.sources.runs import resolve_run
from tablesync.sources.tables import Tables, table_path
from tablesync.streaming.sync_stream import StreamSync


@pytest.fixture(scope="module")
def t(spark, small):
    return Tables(spark, small)


@pytest.fixture(scope="module")
def lk(t):
    return snapshot.Lookups.load(t.service_master, t.patients, t.insurers)


@pytest.fixture(scope="module")
def first(spark, t, lk):
    return sync.sync_run(spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, lk)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_second_run_has_empty_delta(spark, t, lk, first):
    assert spark.read.parquet(first.delta_path).count() > 0
    ledger = first.ledger
    again = snapshot.detect_delta(snapshot.reconcile_snapshot(t.appointment_extract.where(F.col("extract_id") == first.run.extract_id), ledger, first.run, lk))
    assert again.count() == 0


def test_metrics_are_consistent(spark, first):
    m = {r.metric: r.value for r in first.metrics.collect()}
    assert m["delta_rows"] == m["delta_new"] + m["delta_changed"] + m["delta_deleted"]
    assert m["warehouse_updates"] + m["warehouse_inserts"] <= m["recent_rows"] <= m["delta_rows"]


def test_resume_after_stop_equals_one_run(spark, t, lk, first):
    stopped = sync.sync_run(spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, stop_after_merge=True)
    assert rows(stopped.ledger, ["_ord"]) == rows(t.appointment_ledger, ["_ord"])
    rerun = sync.sync_run(
        spark, t.appointment_extract, t.extract_runs, stopped.ledger, stopped.warehouse, lk
    )
    assert rows(rerun.warehouse, EXPORT_COLUMNS) == rows(first.warehouse, EXPORT_COLUMNS)
    assert rows(rerun.ledger, EXPORT_COLUMNS) == rows(first.ledger, EXPORT_COLUMNS)


def test_failed_run_is_refused(spark, t, lk):
    failed = resolve_run(t.extract_runs, extract_id=t.extract_runs.where("status = 'failed'").first().extract_id)
    with pytest.raises(sync.RunFailed):
        sync.sync_run(spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, run=failed)
    with pytest.raises(sync.RunFailed):
        sync.read_run(t.appointment_extract, failed)


def test_empty_extract_is_refused(spark, t, lk):
    with pytest.raises(ValueError):
        sync.sync_run(spark, t.appointment_extract.limit(0), t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, run=resolve_run(t.extract_runs, t.appointment_extract))


def test_sliced_read_equals_filter(spark, t):
    run = resolve_run(t.extract_runs, t.appointment_extract)
    sliced = sync.read_run(t.appointment_extract, run)
    plain = t.appointment_extract.where(F.col("extract_id") == run.extract_id)
    assert rows(sliced, sliced.columns) == rows(plain, plain.columns)


def test_sliced_source_runs_one_task_per_slice(spark):
    slices = [("2024-01-01", "2024-01-09"), ("2024-01-09", "2024-01-17"), ("2024-01-17", "2024-01-25")]

    def fetch(start, end):
        yield (start, end, 1)
        yield (start, end, 2)

    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("a", StringType()), StructField("b", StringType()), StructField("n", IntegerType())])
    df = api.read_sliced(spark, fetch, slices, schema)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in df.collect()) == sorted((a, b, n) for a, b in slices for n in (1, 2))

    def broken(start, end):
        if start == "2024-01-09":
            raise RuntimeError("slice failed")
        yield (start, end, 1)

    with pytest.raises(Exception):
        api.read_sliced(spark, broken, slices, schema).collect()


def test_stream_equals_batch_runs(spark, small, t, lk):
    ok = (
        t.extract_runs.where("status = 'succeeded'")
        .join(t.appointment_extract.select("extract_id").distinct(), "extract_id", "left_semi")
        .orderBy("as_of")
        .collect()
    )
    ledger, warehouse = t.appointment_ledger, t.warehouse_target
    deltas, counts = [], {}
    for r in ok:
        res = sync.sync_run(spark, t.appointment_extract, t.extract_runs, ledger, warehouse, lk, run=resolve_run(t.extract_runs, extract_id=r.extract_id))
        ledger, warehouse = res.ledger, res.warehouse
        deltas += [(r.extract_id, *row) for row in rows(spark.read.parquet(res.delta_path), ["change", *EXPORT_COLUMNS])]
        counts[r.extract_id] = {m.metric: m.value for m in res.metrics.collect()}
    job = StreamSync(spark, table_path(small, "appointment_extract"), table_path(small, "extract_runs"), t.appointment_ledger, t.warehouse_target, lk, shared_dir(spark, "test-stream"))
    s_ledger, s_warehouse = job.run()
    assert rows(s_warehouse, EXPORT_COLUMNS) == rows(warehouse, EXPORT_COLUMNS)
    assert rows(s_ledger, EXPORT_COLUMNS) == rows(ledger, EXPORT_COLUMNS)
    # Its feed has every run's changes, and its history the counts of each run.
    assert rows(job.changes(), ["extract_id", "kind", *EXPORT_COLUMNS]) == sorted(deltas, key=str)
    names = {"extracted": "rows_extracted", "new_rows": "delta_new", "changed_rows": "delta_changed", "deleted_rows": "delta_deleted", "recent_rows": "recent_rows", "warehouse_inserted": "warehouse_inserts", "warehouse_updated": "warehouse_updates"}
    found = {h.extract_id: {names[c]: h[c] for c in names} for h in job.history().collect()}
    assert found == {run: {name: c[name] for name in names.values()} for run, c in counts.items()}
    # A restart with nothing new applies nothing and keeps the state.
    again_ledger, _ = job.run()
    assert rows(again_ledger, EXPORT_COLUMNS) == rows(ledger, EXPORT_COLUMNS)


def test_delta_does_not_depend_on_partitioning(spark, t, lk):
    run = resolve_run(t.extract_runs, t.appointment_extract)
    rows_of_run = t.appointment_extract.where(F.col("extract_id") == run.extract_id)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            delta = snapshot.detect_delta(snapshot.reconcile_snapshot(rows_of_run.repartition(int(n)), t.appointment_ledger, run, lk))
            results.append(rows(delta, delta.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]


def test_late_rows_replay_to_the_batch_result(spark, t, lk):
    from tablesync.operators.history import next_runs

    nxt = next_runs(t.extract_runs)
    flagged = t.appointment_extract.join(F.broadcast(nxt), "extract_id", "left").withColumn(
        "_late", F.coalesce(F.col("landed_at") >= F.col("next_as_of"), F.lit(False))
    )
    assert flagged.where("_late").count() > 0
    landed = shared_dir(spark, "test-landed")
    cols = t.appointment_extract.columns
    flagged.where("not _late").select(*cols).coalesce(1).write.parquet(landed, mode="append")
    flagged.where("_late").select(*cols).coalesce(1).write.parquet(landed, mode="append")

    ok = (
        t.extract_runs.where("status = 'succeeded'")
        .join(t.appointment_extract.select("extract_id").distinct(), "extract_id", "left_semi")
        .orderBy("as_of")
        .collect()
    )
    ledger, warehouse = t.appointment_ledger, t.warehouse_target
    for r in ok:
        res = sync.sync_run(spark, t.appointment_extract, t.extract_runs, ledger, warehouse, lk, run=resolve_run(t.extract_runs, extract_id=r.extract_id))
        ledger, warehouse = res.ledger, res.warehouse

    job = StreamSync(
        spark, landed, t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, shared_dir(spark, "test-late"), max_files_per_trigger=1
    )
    s_ledger, s_warehouse = job.run()
    assert len(job.chain()) == len(ok)
    # The late file arrived in a second batch and made the chain replay.
    assert spark.read.parquet(job.progress_path).select("generation").distinct().count() >= 2
    assert rows(s_warehouse, EXPORT_COLUMNS) == rows(warehouse, EXPORT_COLUMNS)
    assert rows(s_ledger, EXPORT_COLUMNS) == rows(ledger, EXPORT_COLUMNS)


def test_initial_load_marks_every_key_new_and_then_settles(spark, t, lk):
    result = sync.initial_load(spark, t.appointment_extract, t.extract_runs, lk)
    delta = spark.read.parquet(result.delta_path)
    assert {r.change for r in delta.select("change").distinct().collect()} == {"new"}
    ledger = result.ledger
    assert ledger.count() == ledger.select("ID").distinct().count() == delta.count()
    assert result.warehouse.count() == delta.count()
    rows_of_run = t.appointment_extract.where(F.col("extract_id") == result.run.extract_id)
    again = snapshot.detect_delta(snapshot.reconcile_snapshot(rows_of_run, ledger, result.run, lk))
    assert again.count() == 0


def test_sync_into_month_partitioned_warehouse_matches_folder_sync(spark, t, lk, first):
    import uuid

    from tablesync.sinks import tables as sinks

    location = shared_dir(spark, "test-month-sync")
    ns = "ms_" + uuid.uuid4().hex[:8]
    sinks.create_namespace(spark, ns, location)
    table = f"{ns}.warehouse"
    sync.create_month_partitioned(spark, t.warehouse_target, table)
    res = sync.sync_run(spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, None, lk, run=first.run, warehouse_table=table)
    assert rows(spark.table(table), EXPORT_COLUMNS) == rows(first.warehouse, EXPORT_COLUMNS)
    m = {r.metric: r.value for r in res.metrics.collect()}
    f = {r.metric: r.value for r in first.metrics.collect()}
    assert (m["warehouse_updates"], m["warehouse_inserts"]) == (f["warehouse_updates"], f["warehouse_inserts"])


def test_stream_goes_on_after_a_stop_in_mid_run(spark, small, t, lk, monkeypatch):
    from tablesync.streaming import sync_stream

    def stream(name):
        return StreamSync(spark, table_path(small, "appointment_extract"), t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, shared_dir(spark, name))

    calls = []

    def stops_once(*args, **kwargs):
        result = sync.sync_run(*args, **kwargs)
        calls.append(kwargs["run"].extract_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after the writes, before they were recorded")
        return result

    monkeypatch.setattr(sync_stream, "sync_run", stops_once)
    job = stream("test-stopped")
    with pytest.raises(Exception, match="stopped after the writes"):
        job.run()
    assert [r.extract_id for r in job.chain()] == calls[:1]
    stopped = job.run()
    whole = stream("test-whole").run()
    for found, expected in zip(stopped, whole, strict=True):
        assert rows(found, EXPORT_COLUMNS) == rows(expected, EXPORT_COLUMNS)
