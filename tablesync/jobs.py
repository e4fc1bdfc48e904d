"""Runnable jobs: each reads the sync's tables from a folder and returns one
result DataFrame.

Every job takes ``(spark, tables_dir)``.  Jobs that write (staging tables, exports,
merged targets, the ledger) write under a fresh folder in the cluster's shared
checkpoint location and return what they read back.  Unless stated otherwise, the
run a job works on is the succeeded run with the greatest clock that has landed
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, TimestampNTZType

from tablesync import preset
from tablesync.config import prepare_session, shared_dir
from tablesync.functions.dates import completed_hours, iso_week, month_label, parse_timestamp, week_range_label
from tablesync.functions.numbers import coerce_number
from tablesync.functions.render import export_text, fingerprint, row_hash as hash_of_row
from tablesync.functions.text import normalize_id, normalize_status, title_case, trim
from tablesync.operators import approx, audit, cleaning, dedupe, history, lookups, merge, quality, reconcile, reports
from tablesync.plans import snapshot, sync
from tablesync.plans.ledger_log import LedgerLog
from tablesync.plans.transform import transform_all as transform_extract
from tablesync.schema import EXPORT_COLUMNS, MERGE_FINGERPRINT_COLUMNS, NON_KEY_COLUMNS, SOURCE_FIELDS, TIMESTAMP_COLUMNS
from tablesync.sinks import tables as sinks
from tablesync.sources import api, ingest, ledger as ledger_source, runs as run_source
from tablesync.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, tables_dir)


def _run(t: Tables) -> run_source.Run:
    return run_source.resolve_run(t.extract_runs, t.appointment_extract)


def _run_rows(t: Tables, run: run_source.Run) -> DataFrame:
    return t.appointment_extract.where(F.col("extract_id") == F.lit(run.extract_id))


def _lookups(t: Tables) -> snapshot.Lookups:
    return snapshot.Lookups.load(t.service_master, t.patients, t.insurers)


def _warehouse_ntz(t: Tables) -> DataFrame:
    """The warehouse with its UTC-labelled timestamps as wall-clock values."""
    wh = t.warehouse_target
    return wh.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["CreatedDate", "LastModifiedDate", "StartDate", "EndDate"]})


# ---- scalar derivations over the warehouse -------------------------------------------


def date_only(spark, tables_dir):
    """Calendar date of each appointment's start."""
    wh = _t(spark, tables_dir).warehouse_target
    return wh.select("ID", F.to_date(F.col("StartDate").cast("timestamp_ntz")).alias("StartOnlyDate"))


def month_number(spark, tables_dir):
    """Month (1 to 12) of each appointment's start."""
    wh = _warehouse_ntz(_t(spark, tables_dir))
    return wh.select("ID", F.month("StartDate").alias("Month"))


def iso_week_job(spark, tables_dir):
    """ISO week number of each appointment's start date, recomputed."""
    wh = _warehouse_ntz(_t(spark, tables_dir))
    return wh.select("ID", iso_week("StartDate").alias("Week"))


def week_range_label_job(spark, tables_dir):
    """Friday-to-Thursday business-week labels of start and creation."""
    wh = _warehouse_ntz(_t(spark, tables_dir))
    return wh.select(
        "ID",
        week_range_label("StartDate").alias("WeekDate"),
        week_range_label("CreatedDate").alias("CreationWeekDate"),
    )


def month_label_job(spark, tables_dir):
    """``MM/YY`` label of each appointment's start month."""
    wh = _warehouse_ntz(_t(spark, tables_dir))
    return wh.select("ID", month_label("StartDate").alias("MonthDate"))


def completed_hours_job(spark, tables_dir):
    """Completed hours: duration (negatives as 0) times the done flag."""
    wh = _warehouse_ntz(_t(spark, tables_dir))
    return wh.select("ID", completed_hours("StartDate", "EndDate", "Done").alias("Time"))


def format_timestamps(spark, tables_dir):
    """Warehouse date columns in the ledger's text forms; null stays null."""
    return _dates_as_text(_warehouse_ntz(_t(spark, tables_dir)).select("ID", *TIMESTAMP_COLUMNS, "StartOnlyDate"))


def _dates_as_text(df: DataFrame) -> DataFrame:
    texts = {c: F.date_format(c, "MM/dd/yyyy HH:mm:ss") for c in TIMESTAMP_COLUMNS}
    return df.withColumns(texts | {"StartOnlyDate": F.date_format("StartOnlyDate", "MM/dd/yyyy")})


# ---- filters -----------------------------------------------------------------------------


def filter_window(spark, tables_dir):
    """Ledger rows whose parsed start lies in the run window."""
    t = _t(spark, tables_dir)
    run = _run(t)
    led = t.appointment_ledger.select("_ord", "ID", parse_timestamp("StartDate").alias("StartDate"))
    return led.where(run.in_window(F.col("StartDate")))


def filter_recent(spark, tables_dir):
    """Warehouse rows modified within ten days of the run's clock."""
    t = _t(spark, tables_dir)
    run = _run(t)
    return reconcile.filter_recent(t.warehouse_target, run).select("ID", "LastModifiedDate")


def drop_null_keys(spark, tables_dir):
    """Extract rows with a non-null, non-empty key."""
    return cleaning.drop_null_keys(_t(spark, tables_dir).appointment_extract)


def blank_to_null(spark, tables_dir):
    """Ledger with exactly empty text turned into null."""
    led = _t(spark, tables_dir).appointment_ledger
    return cleaning.blank_to_null_all(led, EXPORT_COLUMNS).select("_ord", *EXPORT_COLUMNS)


# ---- text cleaning ---------------------------------------------------------------------------


def strip_chars(spark, tables_dir):
    """Extract with U+00B4 removed from the 14 source text columns."""
    ex = _t(spark, tables_dir).appointment_extract
    return cleaning.strip_chars_all(ex, columns=SOURCE_FIELDS)


def trim_columns(spark, tables_dir):
    """Extract with the categorical text columns trimmed."""
    return cleaning.trim_columns(_t(spark, tables_dir).appointment_extract)


def title_case_job(spark, tables_dir):
    """Extract with the name-like columns title-cased."""
    return cleaning.title_case_columns(_t(spark, tables_dir).appointment_extract)


def normalize_status_job(spark, tables_dir):
    """Raw status and its normalized form, per extract row."""
    ex = _t(spark, tables_dir).appointment_extract
    return ex.select(F.col("ConfirmationStatus").alias("raw_status"), normalize_status("ConfirmationStatus").alias("ConfirmationStatus"))


def parse_timestamps(spark, tables_dir):
    """The four raw date columns parsed month first."""
    ex = _t(spark, tables_dir).appointment_extract
    return ex.select("ID", *[parse_timestamp(c).alias(c) for c in ["CreatedDate", "LastModifiedDate", "StartDate", "EndDate"]])


def normalize_ids(spark, tables_dir):
    """Raw and normalized ID, PatientID and PatientCaseID per extract row."""
    ex = _t(spark, tables_dir).appointment_extract
    return ex.select(
        F.col("ID").alias("raw_id"),
        normalize_id("ID").alias("ID"),
        F.col("PatientID").alias("raw_patient_id"),
        normalize_id("PatientID").alias("PatientID"),
        F.col("PatientCaseID").alias("raw_case_id"),
        normalize_id("PatientCaseID").alias("PatientCaseID"),
    )


def coerce_numeric(spark, tables_dir):
    """The ledger's numeric text cells read as doubles."""
    led = _t(spark, tables_dir).appointment_ledger
    return led.select("_ord", *[coerce_number(c).alias(f"{c}_num") for c in ["Done", "Month", "Week", "Time"]])


def conform_columns(spark, tables_dir):
    """Extract shaped to exactly the 24 export columns."""
    return cleaning.conform_columns(_t(spark, tables_dir).appointment_extract)


def to_text(spark, tables_dir):
    """Warehouse rendered as canonical text, null as empty text."""
    return cleaning.to_text(_t(spark, tables_dir).warehouse_target, EXPORT_COLUMNS)


def custom_converters(spark, tables_dir):
    """Ledger converted by a caller-supplied map of types and column functions:
    dates parsed, numbers typed, the status normalized and names title-cased."""
    led = _t(spark, tables_dir).appointment_ledger
    mapping = {
        "ID": normalize_id,
        "CreatedDate": TimestampNTZType(),
        "LastModifiedDate": TimestampNTZType(),
        "StartDate": TimestampNTZType(),
        "EndDate": TimestampNTZType(),
        "StartOnlyDate": DateType(),
        "Done": IntegerType(),
        "Month": IntegerType(),
        "Week": IntegerType(),
        "Time": DoubleType(),
        "ConfirmationStatus": normalize_status,
        "PatientFullName": title_case,
    }
    return cleaning.convert_columns(led, mapping)


# ---- lookups ----------------------------------------------------------------------------------


def load_service_lookup(spark, tables_dir):
    """Reason-to-service lookup from the master sheet."""
    return lookups.load_service_lookup(_t(spark, tables_dir).service_master)


def load_done_catalog(spark, tables_dir):
    """Status-to-done catalog: built-in entries overridden by the master sheet."""
    return lookups.load_done_catalog(_t(spark, tables_dir).service_master)


def load_patients(spark, tables_dir):
    """Patient-to-insurer dimension, one row per patient."""
    return lookups.load_patients(_t(spark, tables_dir).patients)


def load_insurers(spark, tables_dir):
    """Case-name-to-insurer-id lookup."""
    return lookups.load_insurers(_t(spark, tables_dir).insurers)


def lookup_service(spark, tables_dir):
    """Service of every distinct raw reason, keyed by its cleaned form."""
    t = _t(spark, tables_dir)
    reasons = t.appointment_extract.select(F.col("AppointmentReason1").alias("raw_reason")).distinct()
    keyed = reasons.withColumn("AppointmentReason1", title_case(trim(F.translate("raw_reason", preset.STRIP_CHARACTERS, ""))))
    out = lookups.lookup_service(keyed, lookups.load_service_lookup(t.service_master))
    return out.select("raw_reason", F.col("AppointmentReason1").alias("reason_key"), "Service")


def lookup_done(spark, tables_dir):
    """Done flag of every distinct raw status through the layered catalog."""
    t = _t(spark, tables_dir)
    statuses = t.appointment_extract.select(F.col("ConfirmationStatus").alias("raw_status")).distinct()
    keyed = statuses.withColumn("ConfirmationStatus", normalize_status("raw_status"))
    out = lookups.lookup_done(keyed, lookups.load_done_catalog(t.service_master))
    return out.select("raw_status", "ConfirmationStatus", "Done")


def fill_case_name(spark, tables_dir):
    """Case name of every distinct (patient, case name, scenario) triple."""
    t = _t(spark, tables_dir)
    triples = t.appointment_extract.select("PatientID", "PatientCaseName", "PatientCasePayerScenario").distinct()
    triples = triples.withColumn("raw_case_name", F.col("PatientCaseName"))
    out = lookups.fill_case_name(triples, lookups.load_patients(t.patients))
    return out.select("PatientID", "raw_case_name", "PatientCasePayerScenario", "PatientCaseName")


def lookup_case_id(spark, tables_dir):
    """Insurer id of every distinct case name."""
    t = _t(spark, tables_dir)
    names = t.appointment_extract.select("PatientCaseName").distinct()
    return lookups.lookup_case_id(names, lookups.load_insurers(t.insurers)).select("PatientCaseName", "CaseNameID")


# ---- reconciliation ------------------------------------------------------------------------------


def find_deleted(spark, tables_dir):
    """Tombstone candidates of the run."""
    t = _t(spark, tables_dir)
    run = _run(t)
    return reconcile.find_deleted(t.appointment_ledger, _run_rows(t, run), run)


def impacted_keys(spark, tables_dir):
    """Keys the run touches, with whether each is in the extract."""
    t = _t(spark, tables_dir)
    run = _run(t)
    return reconcile.impacted_keys(t.appointment_ledger, _run_rows(t, run), run)


def filter_by_keys(spark, tables_dir):
    """Ledger rows of the run's touched keys, whatever their date."""
    t = _t(spark, tables_dir)
    run = _run(t)
    keys = reconcile.impacted_keys(t.appointment_ledger, _run_rows(t, run), run)
    rows = reconcile.filter_by_keys(t.appointment_ledger, keys)
    return rows.select("_ord", F.col("_key").alias("ID"), "ConfirmationStatus")


def coalesce_sides(spark, tables_dir):
    """Extract and touched ledger rows joined by key, extract values winning."""
    t = _t(spark, tables_dir)
    run = _run(t)
    cols = ["ConfirmationStatus", "PatientCaseName", "ServiceLocationName"]
    blank = {c: F.nullif(F.col(c), F.lit("")) for c in cols}
    ext = reconcile.latest_extract_rows(_run_rows(t, run), cols).withColumns(blank)
    keyed = t.appointment_ledger.withColumn("ID", normalize_id("ID")).where(F.col("ID").isNotNull())
    in_window = F.coalesce(run.in_window(parse_timestamp("StartDate")), F.lit(False))
    led = keyed.withColumn("_in", in_window).groupBy("ID").agg(
        F.max(F.struct("_ord", *cols)).alias("_w"), F.max("_in").alias("in_window")
    ).select("ID", "in_window", *[F.nullif(F.col(f"_w.{c}"), F.lit("")).alias(c) for c in cols])
    out = reconcile.coalesce_sides(ext, led, cols, keep="touched")
    return out.select("ID", "in_extract", "in_ledger", *cols)


def mark_deleted(spark, tables_dir):
    """Typed ledger rows with the run's tombstones marked Deleted."""
    t = _t(spark, tables_dir)
    run = _run(t)
    typed = ledger_source.scan_ledger(t.appointment_ledger)
    deleted = reconcile.find_deleted(t.appointment_ledger, _run_rows(t, run), run)
    out = reconcile.mark_deleted(typed, deleted_keys=deleted)
    return out.select("_ord", "ID", "ConfirmationStatus", "Done", "Time")


def key_outcomes(spark, tables_dir):
    """What the run does to each key: inserted, coalesced or tombstoned."""
    t = _t(spark, tables_dir)
    run = _run(t)
    return reconcile.key_outcomes(t.appointment_ledger, _run_rows(t, run), run)


def transform_all(spark, tables_dir):
    """The run's extract cleaned and derived, exact repeats collapsed."""
    t = _t(spark, tables_dir)
    run = _run(t)
    lk = _lookups(t)
    return transform_extract(_run_rows(t, run), lk.services, lk.catalog)


def reconcile_snapshot(spark, tables_dir):
    """Processed rows of the run: coalesced extract rows and tombstones."""
    t = _t(spark, tables_dir)
    run = _run(t)
    snap = snapshot.reconcile_snapshot(_run_rows(t, run), t.appointment_ledger, run, _lookups(t))
    return snap.select(*EXPORT_COLUMNS, "in_extract", "in_ledger")


def finalize_export(spark, tables_dir):
    """Stored ledger rows finished for export: one row per key, done and hours
    recomputed, keys the run's extract lost marked Deleted, case names and ids filled,
    identifiers normalized, dates in the ledger's text forms."""
    t = _t(spark, tables_dir)
    run = _run(t)
    lost = reconcile.find_deleted(t.appointment_ledger, _run_rows(t, run), run).select("ID", F.lit(True).alias("lost"))
    led = snapshot.ledger_side(t.appointment_ledger, None).join(lost, "ID", "left")
    rows = led.withColumns({"in_extract": F.col("lost").isNull(), "in_ledger": F.lit(True)})
    return _dates_as_text(snapshot.finalize_export(rows, _lookups(t)).select(*EXPORT_COLUMNS))


def restate_history(spark, tables_dir):
    """The whole warehouse restated with today's lookups, written to a new location
    and read back."""
    t = _t(spark, tables_dir)
    out = shared_dir(spark, "restated")
    snapshot.restate_history(_warehouse_ntz(t), _lookups(t)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def detect_delta(spark, tables_dir):
    """Rows the run must write: new keys and keys that differ from the ledger."""
    t = _t(spark, tables_dir)
    run = _run(t)
    return snapshot.find_delta(_run_rows(t, run), t.appointment_ledger, run, _lookups(t))


def split_upsert(spark, tables_dir):
    """Upsert plan of the exported warehouse rows against the ledger."""
    t = _t(spark, tables_dir)
    exported = _export_rows(t)
    return merge.split_upsert(exported, t.appointment_ledger)


def planned_changes(spark, tables_dir):
    """The exported warehouse rows, each with what it does to the ledger and at which row."""
    t = _t(spark, tables_dir)
    exported = _export_rows(t)
    return exported.join(merge.split_upsert(exported, t.appointment_ledger), "ID").select("action", "target_ord", *EXPORT_COLUMNS)


def _export_rows(t: Tables) -> DataFrame:
    wh = t.warehouse_target
    types = {f.name: f.dataType for f in wh.schema.fields}
    return wh.select(*[export_text(c, types[c]).alias(c) for c in EXPORT_COLUMNS])


# ---- deduplication -----------------------------------------------------------------------------------


def distinct_rows(spark, tables_dir):
    """Extract with exact repeats dropped."""
    return dedupe.distinct_rows(_t(spark, tables_dir).appointment_extract)


def dedupe_keep_last(spark, tables_dir):
    """One ledger row per normalized key, the last in row order."""
    led = _t(spark, tables_dir).appointment_ledger.withColumn("ID", normalize_id("ID"))
    return dedupe.keep_greatest(led, "ID", ["_ord"], ["_ord", "ConfirmationStatus", "StartDate"])


def latest_per_key(spark, tables_dir):
    """Newest version of each appointment across the landed succeeded runs."""
    t = _t(spark, tables_dir)
    typed, _ = ingest.ingest_extract(t.appointment_extract, t.extract_runs)
    return dedupe.latest_per_key(typed)


def dedupe_responses(spark, tables_dir):
    """First fetch of each API page, with its appointment count."""
    return api.dedupe_responses(_t(spark, tables_dir).api_responses)


# ---- quality ---------------------------------------------------------------------------------------------


def validate_rules(spark, tables_dir):
    """Violations of the five output rules in the warehouse."""
    return quality.validate_rules(_warehouse_ntz(_t(spark, tables_dir)))


def count_unparsed(spark, tables_dir):
    """Per raw date column, values that do not parse."""
    return quality.count_unparsed(_t(spark, tables_dir).appointment_extract)


def unmapped_values(spark, tables_dir):
    """Normalized statuses the done catalog lacks, with row counts."""
    t = _t(spark, tables_dir)
    return quality.unmapped_values(t.appointment_extract, lookups.load_done_catalog(t.service_master))


def count_negative_durations(spark, tables_dir):
    """Per run, rows whose end precedes their start."""
    return quality.count_negative_durations(_t(spark, tables_dir).appointment_extract)


def merge_fingerprint(spark, tables_dir):
    """MD5 fingerprint of the 21 merge-deciding columns of each warehouse row."""
    wh = _t(spark, tables_dir).warehouse_target
    types = {f.name: f.dataType for f in wh.schema.fields}
    return wh.select("ID", fingerprint([(c, types[c]) for c in MERGE_FINGERPRINT_COLUMNS]).alias("fingerprint"))


def row_hash(spark, tables_dir):
    """64-bit hash of each ledger row's columns other than its key."""
    ledger = _t(spark, tables_dir).appointment_ledger
    return ledger.select("_ord", hash_of_row([(c, StringType()) for c in NON_KEY_COLUMNS]).alias("row_hash"))


def run_quality(spark, tables_dir):
    """Quality counts of every succeeded run, one row per run and rule."""
    t = _t(spark, tables_dir)
    lk = _lookups(t)
    return quality.run_quality(ingest.succeeded_rows(t.appointment_extract, t.extract_runs), lk.services, lk.catalog)


# The ledger's typed columns; the others stay text.
LEDGER_CONTRACT = """{"columns": [
    {"name": "CreatedDate", "target_type": "datetime"},
    {"name": "LastModifiedDate", "target_type": "datetime"},
    {"name": "StartDate", "target_type": "datetime"},
    {"name": "EndDate", "target_type": "datetime"},
    {"name": "StartOnlyDate", "target_type": "date"},
    {"name": "PatientID", "target_type": "integer_nullable"},
    {"name": "PatientCaseID", "target_type": "integer_nullable"},
    {"name": "Done", "target_type": "integer_nullable"},
    {"name": "Month", "target_type": "integer_nullable"},
    {"name": "Week", "target_type": "integer_nullable"},
    {"name": "Time", "target_type": "float"}
]}"""


def cast_to_schema(spark, tables_dir):
    """The text ledger typed by a JSON column contract."""
    ledger = _t(spark, tables_dir).appointment_ledger
    return cleaning.cast_to_schema(ledger, cleaning.contract_schema(LEDGER_CONTRACT)).select("_ord", *EXPORT_COLUMNS)


# ---- sources ------------------------------------------------------------------------------------------------


def date_slices(spark, tables_dir):
    """Request slices of every run."""
    return run_source.date_slices(_t(spark, tables_dir).extract_runs)


def extract_sliced(spark, tables_dir):
    """The run's extract read slice by slice; a failed run fails the read."""
    t = _t(spark, tables_dir)
    run = run_source.resolve_run(t.extract_runs, t.appointment_extract, latest_by="extract_id")
    return sync.read_run(t.appointment_extract, run)


def flatten_response(spark, tables_dir):
    """One row per appointment element of the paged API responses."""
    return api.flatten_response(_t(spark, tables_dir).api_responses)


def scan_ledger(spark, tables_dir):
    """The text ledger as typed rows, blank rows dropped."""
    return ledger_source.scan_ledger(_t(spark, tables_dir).appointment_ledger)


def ingest_extract(spark, tables_dir):
    """Succeeded runs landed as a typed table partitioned by run; rows without a
    key or start go to a quarantine table.  Returns the typed table read back."""
    t = _t(spark, tables_dir)
    typed, quarantine = ingest.ingest_extract(t.appointment_extract, t.extract_runs)
    out = shared_dir(spark, "ingest")
    ingest.write_landed(typed, quarantine, f"{out}/typed", f"{out}/quarantine")
    back = spark.read.parquet(f"{out}/typed").withColumn("extract_id", F.col("extract_id").cast("long"))
    return back.select(*ingest.TYPED_EXTRACT_COLUMNS)


# ---- sinks ----------------------------------------------------------------------------------------------------


def write_table(spark, tables_dir):
    """Typed ledger rows written to a staging table in replace mode, read back."""
    t = _t(spark, tables_dir)
    typed = ledger_source.scan_ledger(t.appointment_ledger)
    location = shared_dir(spark, "staging")
    namespace = "staging_" + location.rsplit("-", 1)[-1]
    sinks.create_namespace(spark, namespace, location)
    return sinks.write_table(typed, f"{namespace}.appointments", mode="replace")


def export_table(spark, tables_dir):
    """Warehouse exported as header-first text files, read back as text.  The
    export first lands the stored ledger's text in the destination, then replaces
    it with the warehouse rows, as a scheduled export replaces its previous file."""
    t = _t(spark, tables_dir)
    out = shared_dir(spark, "export")
    sinks.export_text_files(t.appointment_ledger.select(*EXPORT_COLUMNS), out)
    sinks.export_text_files(_export_rows(t), out, replace=True)
    back = sinks.read_text_files(spark, out, EXPORT_COLUMNS)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def upsert_rows(spark, tables_dir):
    """Exported warehouse rows upserted into the ledger by key.  The ledger is a
    catalog table; the upserted state is written to a new folder and the table is
    pointed at it, so the new ledger takes the old one's place."""
    t = _t(spark, tables_dir)
    location = shared_dir(spark, "ledger")
    namespace = "ledger_" + location.rsplit("-", 1)[-1]
    sinks.create_namespace(spark, namespace, location)
    table = f"{namespace}.appointment_ledger"
    sinks.write_table(t.appointment_ledger, table, mode="fail")
    new_ledger = merge.upsert_rows(spark.table(table), _export_rows(t))
    return sinks.replace_table_data(new_ledger, table, f"{location}/v2").select("_ord", *EXPORT_COLUMNS)


def merge_changed(spark, tables_dir):
    """Typed ledger rows merged into the warehouse target; the merged target is
    written to a new location and read back."""
    t = _t(spark, tables_dir)
    source = merge.latest_source_rows(ledger_source.scan_ledger(t.appointment_ledger)).drop("_ord")
    merged = merge.merge_changed(source, _warehouse_ntz(t))
    out = shared_dir(spark, "warehouse")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def update_columns(spark, tables_dir):
    """Status, done and hours of the ledger overwritten from the exported
    warehouse rows matched by key."""
    t = _t(spark, tables_dir)
    include = ["ConfirmationStatus", "Done", "Time", "Service"]
    out = merge.update_columns(t.appointment_ledger, _export_rows(t), include=include, exclude=["Service"])
    return out.select("_ord", *EXPORT_COLUMNS)


# ---- run history ------------------------------------------------------------------------------------------------


def change_history(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.change_history(t.appointment_extract, t.extract_runs)


def run_changes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.run_changes(t.appointment_extract, t.extract_runs)


def status_transitions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.status_transitions(t.appointment_extract, t.extract_runs)


def late_arrivals(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.late_arrivals(t.appointment_extract, t.extract_runs)


def failed_run_rows(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.failed_run_rows(t.appointment_extract, t.extract_runs)


# ---- reports -------------------------------------------------------------------------------------------------------


def orphan_patients(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.orphan_patients(t.appointment_extract, t.patients)


def ledger_duplicate_keys(spark, tables_dir):
    return reports.ledger_duplicate_keys(_t(spark, tables_dir).appointment_ledger)


def ledger_warehouse_drift(spark, tables_dir):
    t = _t(spark, tables_dir)
    led = t.appointment_ledger.withColumn("ID", normalize_id("ID"))
    last = dedupe.keep_greatest(led, "ID", ["_ord"], ["ConfirmationStatus"])
    return reports.ledger_warehouse_drift(last, t.warehouse_target)


def audit_warehouse(spark, tables_dir):
    """Every value in which ledger and warehouse differ.  Checksums of both are written, so
    that the next audit only needs them updated; equal key ranges aren't compared by value."""
    t = _t(spark, tables_dir)
    typed = ledger_source.scan_ledger(t.appointment_ledger)
    sides = dedupe.keep_greatest(typed, "ID", ["_ord"], NON_KEY_COLUMNS), _warehouse_ntz(t).select("ID", *NON_KEY_COLUMNS)
    out = shared_dir(spark, "audit")
    sums = []
    for name, side in zip(("ledger", "warehouse"), sides, strict=True):
        audit.checksums(side).write.mode("errorifexists").parquet(f"{out}/{name}")
        sums.append(spark.read.parquet(f"{out}/{name}"))
    found = audit.differences(*sides, ranges=audit.differing_ranges(*sums))
    return found.select("ID", "column_name", F.col("one").alias("ledger_value"), F.col("other").alias("warehouse_value"))


def weekly_service_hours(spark, tables_dir):
    return reports.weekly_service_hours(_t(spark, tables_dir).warehouse_target)


def provider_month_utilization(spark, tables_dir):
    return reports.provider_month_utilization(_t(spark, tables_dir).warehouse_target)


def payer_mix_by_month(spark, tables_dir):
    return reports.payer_mix_by_month(_t(spark, tables_dir).warehouse_target)


def provider_overbooking(spark, tables_dir):
    return reports.provider_overbooking(_warehouse_ntz(_t(spark, tables_dir)))


def patient_recall(spark, tables_dir):
    t = _t(spark, tables_dir)
    clock = run_source.succeeded_runs(t.extract_runs).agg(F.max("as_of").cast("timestamp_ntz")).first()[0]
    return reports.patient_recall(t.warehouse_target, clock)


def missed_visits(spark, tables_dir):
    return reports.missed_visits(_t(spark, tables_dir).warehouse_target)


def approx_distinct_patients_by_week(spark, tables_dir):
    t = _t(spark, tables_dir)
    return approx.approx_distinct_patients_by_week(ingest.succeeded_rows(t.appointment_extract, t.extract_runs))


def approx_duration_quantiles(spark, tables_dir):
    return approx.approx_duration_quantiles(_t(spark, tables_dir).warehouse_target)


# ---- whole syncs -----------------------------------------------------------------------------------------------------


def _sync(spark, tables_dir, **kwargs) -> sync.SyncResult:
    t = _t(spark, tables_dir)
    kwargs.setdefault("run", _run(t))
    return sync.sync_run(
        spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, _lookups(t), **kwargs
    )


def sync_run(spark, tables_dir):
    """One scheduled sync of the latest run; returns the new warehouse table."""
    return _sync(spark, tables_dir).warehouse


def sync_from_responses(spark, tables_dir):
    """The newest run synced from its API pages, refused if a planned slice has none;
    returns the new ledger, in which appended rows have no row number yet."""
    t = _t(spark, tables_dir)
    run = run_source.resolve_run(t.extract_runs, t.api_responses)
    extract = sync.land_responses(spark, t.api_responses, t.extract_runs, run)
    result = sync.sync_run(
        spark, extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, _lookups(t), run=run, number_appended=False
    )
    return result.ledger.select("_ord", *EXPORT_COLUMNS)


def run_metrics(spark, tables_dir):
    """Row counts of one sync run as (metric, value) rows."""
    return _sync(spark, tables_dir).metrics


def publish_warehouse(spark, tables_dir):
    """The ledger's latest row per key, published as a delta: recent rows typed,
    staged and merged into the warehouse target.  Returns the merged target."""
    t = _t(spark, tables_dir)
    run = _run(t)
    source = merge.latest_source_rows(ledger_source.scan_ledger(t.appointment_ledger)).drop("_ord")
    location = shared_dir(spark, "publish")
    namespace = "publish_" + location.rsplit("-", 1)[-1]
    sinks.create_namespace(spark, namespace, location)
    merged = sync.publish_warehouse(source, t.warehouse_target, run, f"{namespace}.staging", preset.RECENT_DAYS)
    merged.write.mode("errorifexists").parquet(f"{location}/target")
    return spark.read.parquet(f"{location}/target")


def initial_load(spark, tables_dir):
    """First load from the first succeeded extract with no stored ledger; returns
    the new ledger."""
    t = _t(spark, tables_dir)
    result = sync.initial_load(spark, t.appointment_extract, t.extract_runs, _lookups(t))
    return result.ledger


def resume_after_stop(spark, tables_dir):
    """A sync stopped after the warehouse merge, then rerun from the merged
    warehouse and the unchanged ledger; returns the rerun's new ledger."""
    t = _t(spark, tables_dir)
    lk = _lookups(t)
    run = _run(t)
    stopped = sync.sync_run(
        spark, t.appointment_extract, t.extract_runs, t.appointment_ledger, t.warehouse_target, lk, run=run, stop_after_merge=True
    )
    rerun = sync.sync_run(
        spark,
        t.appointment_extract,
        t.extract_runs,
        stopped.ledger,
        stopped.warehouse,
        lk,
        run=run,
    )
    return rerun.ledger


def sync_stream(spark, tables_dir):
    """Continuous sync over the landed extract; returns the final warehouse."""
    from tablesync.sources.tables import table_path
    from tablesync.streaming.sync_stream import StreamSync

    t = _t(spark, tables_dir)
    job = StreamSync(
        spark,
        table_path(tables_dir, "appointment_extract"),
        t.extract_runs,
        t.appointment_ledger,
        t.warehouse_target,
        _lookups(t),
        shared_dir(spark, "sync-stream"),
    )
    _, warehouse = job.run()
    return warehouse


def compact_ledger(spark, tables_dir):
    """The ledger after every succeeded run, each of which wrote only its changes, compacted
    into a new base."""
    t = _t(spark, tables_dir)
    lk = _lookups(t)
    out = shared_dir(spark, "ledger-log")
    log = LedgerLog(t.appointment_ledger)
    for run in run_source.runs_with_rows(t.extract_runs, t.appointment_extract):
        log = log.add(_run_rows(t, run), run, lk, f"{out}/changes-{run.extract_id}")
    return log.compact(f"{out}/base").read().select("_ord", *EXPORT_COLUMNS)


def _stream(spark, tables_dir, purpose: str, with_warehouse: bool):
    """A continuous sync of extract rows and run states as they land."""
    from tablesync.sources.tables import table_path
    from tablesync.streaming.sync_stream import StreamSync

    t = _t(spark, tables_dir)
    paths = (table_path(tables_dir, name) for name in ("appointment_extract", "extract_runs"))
    warehouse = t.warehouse_target if with_warehouse else None
    job = StreamSync(spark, *paths, t.appointment_ledger, warehouse, _lookups(t), shared_dir(spark, purpose))
    job.run()
    return job


def change_feed(spark, tables_dir):
    """Every change that the continuous sync finds, run by run: new, changed and deleted
    appointments with their new values, dates in the ledger's text forms."""
    return _dates_as_text(_stream(spark, tables_dir, "change-feed", False).changes())


def sync_history(spark, tables_dir):
    """What each run of the continuous sync did: rows read, changes by kind, rows published."""
    return _stream(spark, tables_dir, "sync-history", True).history()


def status_stream_counts(spark, tables_dir):
    """Running rows per run and normalized status over the landed stream."""
    from tablesync.sources.tables import table_path
    from tablesync.streaming import monitors

    _t(spark, tables_dir)
    return monitors.status_stream_counts(spark, table_path(tables_dir, "appointment_extract"), shared_dir(spark, "status-stream"))


def extract_quality_stream(spark, tables_dir):
    """Running per-run quality counts over the landed stream."""
    from tablesync.sources.tables import table_path
    from tablesync.streaming import monitors

    _t(spark, tables_dir)
    return monitors.extract_quality_stream(spark, table_path(tables_dir, "appointment_extract"), shared_dir(spark, "quality-stream"))


def job(name: str):
    """The job function registered under ``name``."""
    fn = globals().get(f"{name}_job") or globals().get(name)
    if fn is None or not callable(fn):
        raise KeyError(name)
    return fn


# ---- operational reports ---------------------------------------------------------------------------------------------


def quarantine_summary(spark, tables_dir):
    """Rows of succeeded runs held back from the typed landing, per run and
    reason (missing key, unparseable start)."""
    t = _t(spark, tables_dir)
    _, quarantine = ingest.ingest_extract(t.appointment_extract, t.extract_runs)
    return quarantine.groupBy("extract_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def unmapped_reasons(spark, tables_dir):
    """Cleaned appointment reasons that the service lookup does not know, with
    their row counts: the appointments that get no service."""
    t = _t(spark, tables_dir)
    key = title_case(trim(F.translate("AppointmentReason1", preset.STRIP_CHARACTERS, "")))
    counts = (
        t.appointment_extract.select(F.nullif(key, F.lit("")).alias("AppointmentReason1"))
        .where(F.col("AppointmentReason1").isNotNull())
        .groupBy("AppointmentReason1")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    services = lookups.bounded(lookups.load_service_lookup(t.service_master)).select("AppointmentReason1")
    return counts.join(services, "AppointmentReason1", "left_anti")


def unmatched_case_names(spark, tables_dir):
    """Cleaned case names (marks stripped, trimmed, title-cased) that match no
    insurer name exactly, with their row counts: the rows whose case id will be
    null."""
    t = _t(spark, tables_dir)
    key = title_case(trim(F.translate("PatientCaseName", preset.STRIP_CHARACTERS, "")))
    counts = (
        t.appointment_extract.select(F.nullif(key, F.lit("")).alias("PatientCaseName"))
        .where(F.col("PatientCaseName").isNotNull())
        .groupBy("PatientCaseName")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = lookups.bounded(lookups.load_insurers(t.insurers)).select(F.col("CaseName").alias("PatientCaseName"))
    return counts.join(names, "PatientCaseName", "left_anti")
