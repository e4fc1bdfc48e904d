"""Sync runs: their extraction windows, request slices and run selection.

A run's window is ``[midnight(as_of - months_back months), midnight(as_of +
months_forward months)]``, both ends inclusive; a day past a month's end becomes
its last day.  Slices start at the window start and step by ``slice_days`` while
the start is on or before the window's end date; each slice is ``[start, start +
slice_days)``, so together they cover the window without gaps or overlaps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync import preset


def wall_clock(value: dt.datetime) -> Column:
    """A naive time as a ``timestamp_ntz`` literal.  ``F.lit`` would read it in the time zone of
    the machine that plans the query."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def window_start_date() -> Column:
    return F.add_months(F.to_date("as_of"), -F.col("months_back"))


def window_end_date() -> Column:
    return F.add_months(F.to_date("as_of"), F.col("months_forward"))


def with_window(runs: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (``timestamp_ntz`` midnights)."""
    return runs.withColumns(
        {
            "window_start": window_start_date().cast("timestamp_ntz"),
            "window_end": window_end_date().cast("timestamp_ntz"),
        }
    )


def date_slices(runs: DataFrame) -> DataFrame:
    """One row per run and request slice: ``extract_id, slice_no, slice_start,
    slice_end`` with dates, ``slice_end`` exclusive."""
    starts = F.sequence(window_start_date(), window_end_date(), F.make_interval(days=F.col("slice_days")))
    return (
        runs.select("extract_id", "slice_days", F.posexplode(starts).alias("slice_no", "slice_start"))
        .select(
            "extract_id",
            F.col("slice_no").cast("int").alias("slice_no"),
            "slice_start",
            F.date_add("slice_start", F.col("slice_days")).alias("slice_end"),
        )
    )


@dataclass(frozen=True)
class Run:
    """One sync run, with its window as wall-clock bounds."""

    extract_id: int
    as_of: dt.datetime
    months_back: int
    months_forward: int
    slice_days: int
    status: str
    window_start: dt.datetime
    window_end: dt.datetime

    @property
    def succeeded(self) -> bool:
        return self.status == preset.SUCCEEDED

    def in_window(self, ts: Column) -> Column:
        """Both ends inclusive: exactly midnight of the end day is in."""
        return ts.between(wall_clock(self.window_start), wall_clock(self.window_end))


def resolve_run(
    runs: DataFrame, extract: DataFrame | None = None, extract_id: int | None = None, latest_by: str = "as_of"
) -> Run:
    """Pick a run and return its parameters.

    With ``extract_id`` that run is returned, whatever its status.  Otherwise the
    succeeded run with the greatest ``latest_by`` (``as_of`` or ``extract_id``)
    that has rows in ``extract``: runs are tried newest first, each with a filter on its
    id that skips other runs' row groups or folders and stops at the first row.
    """
    chosen = with_window(runs)
    if extract_id is not None:
        chosen = chosen.where(F.col("extract_id") == F.lit(extract_id))
    else:
        chosen = chosen.where(F.col("status") == preset.SUCCEEDED)
        chosen = chosen.orderBy(F.col(latest_by).desc(), F.col("extract_id").desc())
    rows = chosen.select(
        "extract_id", F.col("as_of").cast("timestamp_ntz").alias("as_of"), "months_back", "months_forward", "slice_days", "status", "window_start", "window_end"
    ).toLocalIterator()
    if extract is not None and extract_id is None:
        rows = (r for r in rows if not extract.where(F.col("extract_id") == F.lit(r.extract_id)).isEmpty())
    r = next(iter(rows), None)
    if r is None:
        raise ValueError("no matching run" if extract_id is None else f"run {extract_id} not found")
    return Run(
        extract_id=r.extract_id,
        as_of=r.as_of,
        months_back=r.months_back,
        months_forward=r.months_forward,
        slice_days=r.slice_days,
        status=r.status,
        window_start=r.window_start,
        window_end=r.window_end,
    )


def succeeded_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == preset.SUCCEEDED)


def runs_with_rows(runs: DataFrame, extract: DataFrame) -> list[Run]:
    """The succeeded runs that have landed rows, in the order of their clocks."""
    landed = extract.select("extract_id").distinct()
    found = succeeded_runs(runs).join(landed, "extract_id", "left_semi").orderBy("as_of", "extract_id").select("extract_id")
    return [resolve_run(runs, extract_id=row.extract_id) for row in found.collect()]
