"""Reconcile a complete extract with the ledger and find what must be written.

Ledger rows that a run can't touch are left out first; two columns of the ledger tell them.
The plan then has one shuffle on ``ID`` for both sides: each side is reduced to one row
per key with a map-side-combining ``max(struct)``, and the full outer join reuses
that partitioning.  The stored row travels with the joined row, so the delta needs
no second join with the ledger.  The patient lookup, the one join on a dimension
that grows with the data, keys only rows that need a case name and have a numeric
patient reference; the rest carry spread-out keys that match nothing, so they never
pile up in one shuffle partition.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.dates import completed_hours
from tablesync.functions.text import normalize_id, title_case, trim
from tablesync import preset
from tablesync.operators.lookups import (
    BROADCAST_MAX_ROWS,
    Checked,
    check_sizes,
    fill_case_name,
    load_done_catalog,
    load_insurers,
    load_patients,
    load_service_lookup,
    lookup_case_id,
    lookup_done,
    lookup_service,
    patient_number,
)
from tablesync.operators.reconcile import coalesce_sides, mark_deleted, touched_rows
from tablesync.plans.transform import derive_calendar, transform_all
from tablesync.schema import EXPORT_COLUMNS, ID_COLUMNS, NON_KEY_COLUMNS, export_type
from tablesync.sources.ledger import scan_ledger
from tablesync.sources.runs import Run


@dataclass
class Lookups:
    """The four loaded lookups of one run."""

    services: Checked
    catalog: Checked
    patients: DataFrame | None
    insurers: Checked

    @classmethod
    def load(cls, master: DataFrame, patients: DataFrame, insurers: DataFrame) -> "Lookups":
        """Load the lookups.  The raw master and insurer sheets are size-checked
        here, once, in one job; a lookup built from a sheet has at most as many
        rows as the sheet (plus the built-in statuses), so it is broadcast only if
        its sheet passed."""
        raw_master, raw_insurers = check_sizes([master, insurers], BROADCAST_MAX_ROWS - len(preset.BUILTIN_DONE))
        return cls(
            services=Checked(load_service_lookup(master), raw_master.small),
            catalog=Checked(load_done_catalog(master), raw_master.small),
            patients=load_patients(patients),
            insurers=Checked(load_insurers(insurers), raw_insurers.small),
        )


def extract_side(extract_run_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Cleaned and derived extract rows, one per key (newest modification, then
    latest landing, then greatest raw status)."""
    tagged = extract_run_rows.withColumn("_raw_status", F.col("ConfirmationStatus"))
    cleaned = transform_all(tagged, lookups.services, lookups.catalog, distinct=False)
    cols = [c for c in NON_KEY_COLUMNS if c in cleaned.columns]
    best = F.max(
        F.struct(
            F.col("LastModifiedDate").alias("_o0"),
            F.col("landed_at").alias("_o1"),
            F.col("_raw_status").alias("_o2"),
            *[F.col(c) for c in cols],
        )
    ).alias("_w")
    return cleaned.groupBy("ID").agg(best).select("ID", *[F.col(f"_w.{c}").alias(c) for c in cols])


def ledger_side(ledger: DataFrame, run: Run | None) -> DataFrame:
    """Typed stored rows, one per key (greatest ``_ord``), with ``in_window`` true
    when any row of the key starts inside the run window.

    If the ledger has a column ``_age``, only the rows with a key's greatest age count.  Rows
    whose key is white space never replace each other, so they count at any age.
    """
    aged = ledger if "_age" in ledger.columns else ledger.withColumn("_age", F.lit(0))
    typed = scan_ledger(aged, keep=("_age",))
    in_window = F.coalesce(run.in_window(F.col("StartDate")), F.lit(False)) if run else F.lit(False)
    version = F.when(F.col("ID") == "", 0).otherwise(F.col("_age")).alias("_version")
    best = F.max(F.struct(version, "_ord", "_age", *[F.col(c) for c in NON_KEY_COLUMNS])).alias("_w")
    inside = F.max(F.struct(version, in_window.alias("_in"))).alias("_i")
    return typed.groupBy("ID").agg(best, inside).select("ID", F.col("_i._in").alias("in_window"), *[F.col(f"_w.{c}").alias(c) for c in NON_KEY_COLUMNS])


def coalesced_rows(extract_run_rows: DataFrame, ledger: DataFrame, run: Run, lookups: Lookups) -> DataFrame:
    """Touched keys with each column from the extract unless missing, plus the
    stored row as ``_stored`` for the delta."""
    ext = extract_side(extract_run_rows, lookups)
    led = ledger_side(touched_rows(ledger, extract_run_rows, run), run).withColumn("_stored", F.struct(*[F.col(c) for c in NON_KEY_COLUMNS]))
    joined = coalesce_sides(ext, led, NON_KEY_COLUMNS + ["_stored"], keep="touched")
    return joined


def finalize_export(coalesced: DataFrame, lookups: Lookups) -> DataFrame:
    """Finish coalesced rows: recompute done and hours, mark tombstones (keys only
    in the ledger), fill case names and case ids, normalize identifiers.

    Calendar columns and ``Service`` are not recomputed: they come from the
    extract when it has them and from the stored row otherwise.
    """
    df = lookup_done(coalesced, lookups.catalog)
    df = df.withColumn("Time", completed_hours("StartDate", "EndDate", "Done"))
    df = df.withColumn("_tomb", F.col("in_ledger") & ~F.col("in_extract"))
    df = mark_deleted(df, "_tomb").drop("_tomb")
    df = fill_case_name(df, lookups.patients, only_missing=True)
    df = lookup_case_id(df, lookups.insurers)
    # Empty text is the form that normalizing gives to white space; it stays as it is.
    df = df.withColumns({c: F.when(F.col(c) == "", F.col(c)).otherwise(normalize_id(c)) for c in ID_COLUMNS})
    extra = [c for c in df.columns if c not in EXPORT_COLUMNS]
    return df.select(*[F.col(c).cast(export_type(c)).alias(c) for c in EXPORT_COLUMNS], *extra)


def restate_history(warehouse: DataFrame, lookups: Lookups) -> DataFrame:
    """The whole warehouse with every derived column recomputed from its own rows and
    today's lookups.  A reason without a service keeps the stored one."""
    reason = title_case(trim(F.translate("AppointmentReason1", preset.STRIP_CHARACTERS, "")))
    keyed = warehouse.withColumns({"_stored_reason": F.col("AppointmentReason1"), "AppointmentReason1": reason})
    found = lookup_service(keyed, lookups.services).withColumn("AppointmentReason1", F.col("_stored_reason")).drop("_stored_reason")
    df = derive_calendar(lookup_done(found, lookups.catalog))
    df = fill_case_name(mark_deleted(df), lookups.patients, only_missing=True)
    df = lookup_case_id(df, lookups.insurers)
    return df.select(*[F.col(c).cast(export_type(c)).alias(c) for c in EXPORT_COLUMNS])


def reconcile_snapshot(extract_run_rows: DataFrame, ledger: DataFrame, run: Run, lookups: Lookups) -> DataFrame:
    """Processed 24-column rows: extract rows coalesced with stored rows, and
    tombstones for window rows the extract lost.  Keeps ``in_extract``,
    ``in_ledger`` and the stored row ``_stored``."""
    return finalize_export(coalesced_rows(extract_run_rows, ledger, run, lookups), lookups)


def differs(columns: list[str]):
    """True when any column differs from the stored value (nulls equal nulls)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"_stored.{c}"))
    return cond


def detect_delta(snapshot: DataFrame) -> DataFrame:
    """One row per key that is new or differs from its stored row, with
    ``change`` = ``new``, ``changed`` or ``deleted``.  Comparison is on typed
    values, so a reformatted date or ``1`` against ``1.0`` is not a change."""
    changed = ~F.col("in_ledger") | differs(NON_KEY_COLUMNS)
    kind = (
        F.when(~F.col("in_ledger"), F.lit("new"))
        .when(~F.col("in_extract"), F.lit("deleted"))
        .otherwise(F.lit("changed"))
    )
    return snapshot.where(changed).select(*EXPORT_COLUMNS, kind.alias("change"))


def find_delta(extract_run_rows: DataFrame, ledger: DataFrame, run: Run, lookups: Lookups) -> DataFrame:
    """What :func:`detect_delta` finds in the run's snapshot, with less to shuffle.

    Only a missing case name needs the patients, so rows are finished without them first, and
    those that have a name and equal their stored row don't go into that join.
    """
    rows = finalize_export(coalesced_rows(extract_run_rows, ledger, run, lookups), replace(lookups, patients=None))
    nameless = F.col("PatientCaseName").isNull() & patient_number("PatientID").isNotNull()
    left = rows.where(nameless | ~F.col("in_ledger") | differs(NON_KEY_COLUMNS))
    return detect_delta(lookup_case_id(fill_case_name(left, lookups.patients, only_missing=True), lookups.insurers))
