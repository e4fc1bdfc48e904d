"""Approximate statistics against exact answers, and streams against batches."""

from tablesync import jobs
from tablesync.functions.dates import duration_hours
from tablesync.functions.text import trim
from tablesync.operators.quality import extract_quality
from tablesync.sources.tables import Tables
from tablesync.streaming.monitors import status_counts


def test_duration_quantiles_within_one_percent_rank(spark, sf001):
    wh = Tables(spark, sf001).warehouse_target.where("StartDate is not null and EndDate is not null")
    mins = wh.select(trim("ServiceLocationName").alias("location"), (duration_hours("StartDate", "EndDate") * 60).alias("m"))
    groups = {}
    for r in mins.collect():
        groups.setdefault(r.location, []).append(r.m)
    got = {r.location: r for r in jobs.approx_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for loc, values in groups.items():
        values.sort()
        n = len(values)
        assert got[loc].n == n
        for q, est in ((0.5, got[loc].p50), (0.9, got[loc].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (loc, q, est)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_status_stream_equals_batch(spark, sf001):
    streamed = {(r.extract_id, r.ConfirmationStatus): r.rows for r in jobs.status_stream_counts(spark, sf001).collect()}
    batch = {(r.extract_id, r.ConfirmationStatus): r.rows for r in status_counts(Tables(spark, sf001).appointment_extract).collect()}
    assert streamed == batch


def test_quality_stream_equals_batch(spark, sf001):
    streamed = sorted(tuple(r) for r in jobs.extract_quality_stream(spark, sf001).collect())
    batch = sorted(tuple(r) for r in extract_quality(Tables(spark, sf001).appointment_extract).collect())
    assert streamed == batch


def test_stream_restart_neither_loses_nor_double_counts(spark, small):
    from tablesync.config import shared_dir
    from tablesync.streaming import monitors

    ex = Tables(spark, small).appointment_extract
    landed = shared_dir(spark, "test-restart-landed")
    out = shared_dir(spark, "test-restart-state")
    ex.where("extract_id <= 2").coalesce(1).write.parquet(landed, mode="append")
    first = {(r.extract_id, r.ConfirmationStatus): r.rows for r in monitors.status_stream_counts(spark, landed, out).collect()}
    assert {k[0] for k in first} <= {1, 2}
    again = {(r.extract_id, r.ConfirmationStatus): r.rows for r in monitors.status_stream_counts(spark, landed, out).collect()}
    assert again == first
    ex.where("extract_id > 2").coalesce(1).write.parquet(landed, mode="append")
    final = {(r.extract_id, r.ConfirmationStatus): r.rows for r in monitors.status_stream_counts(spark, landed, out).collect()}
    batch = {(r.extract_id, r.ConfirmationStatus): r.rows for r in status_counts(ex).collect()}
    assert final == batch
