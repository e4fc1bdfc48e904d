"""One scheduled sync run, and its variants: first load and resume after a stop.

Order matters.  The delta is written to a staging folder first: it feeds two
writes and one of them replaces a table the delta reads, and a cached DataFrame
would be recomputed from changed inputs after a lost executor.  The warehouse is
merged before the ledger is written, so after a crash between the two the next
run finds the same delta and the merge absorbs the repeat.  New tables are written
to new folders, never over a table the plan is reading.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.config import shared_dir
from tablesync.functions.dates import parse_timestamp
from tablesync.operators import merge, reconcile
from tablesync.plans import snapshot
from tablesync.plans.ledger_log import LedgerLog, to_ledger_text
from tablesync.schema import EXPORT_COLUMNS, EXTRACT_SCHEMA, LEDGER_TEXT_SCHEMA, TIMESTAMP_COLUMNS, WAREHOUSE_SCHEMA
from tablesync.sources.api import extract_from_responses
from tablesync.sources.runs import Run, date_slices, resolve_run


@dataclass
class SyncResult:
    """The tables after a run, where it wrote them, and its row counts as ``(metric,
    value)``.  The path of a table that the run left as it was is null.  ``merged`` counts the
    warehouse rows updated and inserted."""

    run: Run
    ledger: DataFrame | LedgerLog
    warehouse: DataFrame
    ledger_path: str | None
    warehouse_path: str | None
    delta_path: str
    metrics: DataFrame
    merged: dict[str, int]


class RunFailed(RuntimeError):
    """The run did not succeed, so its rows must not reach the ledger."""


def read_run(extract: DataFrame, run: Run) -> DataFrame:
    """All landed rows of the run, whatever slice they name.  A failed run raises
    before anything is read.  The run id is a pushed-down filter, so row groups or
    run folders of other runs are skipped."""
    if not run.succeeded:
        raise RunFailed(f"run {run.extract_id} has status {run.status}")
    return extract.where(F.col("extract_id") == F.lit(run.extract_id))


def to_warehouse_types(df: DataFrame) -> DataFrame:
    """Typed rows in warehouse form: wall-clock timestamps labelled UTC."""
    return df.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(EXPORT_COLUMNS, WAREHOUSE_SCHEMA.fields)])


def assign_new_ords(ledger: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Give appended rows (null ``_ord``) row numbers after the greatest stored one.

    The numbers are unique and increasing but not consecutive; only their order
    matters.  The greatest ``_ord`` is read from ``stored`` (the ledger before the
    upsert, whose row numbers are the only ones kept), a plain scan; that one
    scalar reaches the driver.
    """
    top = (stored if stored is not None else ledger).agg(F.max("_ord")).first()[0] or 0
    fresh = F.lit(top + 1) + F.monotonically_increasing_id()
    return ledger.withColumn("_ord", F.coalesce(F.col("_ord"), fresh))


def _metric(df: DataFrame, name: str, condition=None) -> DataFrame:
    value = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def publish_warehouse(delta: DataFrame, warehouse: DataFrame, run: Run, staging_table: str, days_back: int | None) -> DataFrame:
    """Keep recently modified delta rows, type them, replace the staging table and
    merge staging into the target.  Returns the merged target with ``_action``."""
    from tablesync.sinks.tables import write_table

    recent = reconcile.filter_recent(delta.select(*EXPORT_COLUMNS), run, days_back)
    staged = write_table(to_warehouse_types(recent), staging_table, mode="replace")
    source = staged.withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMESTAMP_COLUMNS})
    target = warehouse.withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMESTAMP_COLUMNS})
    return merge.merge_stored(source, target)


def sync_run(
    spark: SparkSession,
    extract: DataFrame,
    runs: DataFrame,
    ledger: DataFrame | LedgerLog,
    warehouse: DataFrame | None,
    lookups: snapshot.Lookups,
    run: Run | None = None,
    days_back: int | None = preset.RECENT_DAYS,
    allow_empty_extract: bool = False,
    stop_after_merge: bool = False,
    out_dir: str | None = None,
    warehouse_table: str | None = None,
    number_appended: bool = True,
) -> SyncResult:
    """Reconcile the run's complete extract with the ledger, write the delta to
    staging, merge it into the warehouse, then upsert the ledger.

    ``ledger`` is the all-text ledger with ``_ord``; ``warehouse`` the typed target, or null
    to keep the ledger only.  A ledger given as a log isn't rewritten: the delta becomes its
    next change set.
    Returns the new locations; with ``stop_after_merge`` the ledger is left as it
    was, as after a crash between the two writes.  An empty delta writes neither table,
    and one without recently modified rows leaves the warehouse alone.  Appended ledger
    rows are numbered after the stored ones, or get a null ``_ord`` without
    ``number_appended``.  With ``warehouse_table`` (a
    month-partitioned catalog table, see :func:`create_month_partitioned`) the
    warehouse is merged in place, rewriting only the start months the delta
    touches, instead of being written whole to a new folder; ``warehouse`` is
    then ignored.
    """
    run = run or resolve_run(runs, extract)
    if not run.succeeded:
        raise RunFailed(f"run {run.extract_id} has status {run.status}; its rows stay quarantined")
    out = out_dir or shared_dir(spark, f"sync-run{run.extract_id}")
    rows = extract.where(F.col("extract_id") == F.lit(run.extract_id))
    if not allow_empty_extract and rows.isEmpty():
        raise ValueError(f"run {run.extract_id} has no rows; an empty extract would tombstone the whole window")

    delta_path = f"{out}/delta"
    log = ledger if isinstance(ledger, LedgerLog) else LedgerLog(ledger)
    added = log.add(rows, run, lookups, delta_path)
    delta = spark.read.parquet(delta_path)

    from tablesync.sinks.tables import create_namespace

    merge_counts = {"warehouse_updates": 0, "warehouse_inserts": 0}
    recent = reconcile.filter_recent(delta.select(*EXPORT_COLUMNS), run, days_back)
    changed = not delta.isEmpty()
    publish = changed and (warehouse is not None or warehouse_table is not None) and not recent.isEmpty()
    warehouse_path = None
    observation = Observation("merge")
    if publish:
        namespace = f"sync_{uuid.uuid4().hex}"
        create_namespace(spark, namespace, f"{out}/catalog")
    if publish and warehouse_table is not None:
        from tablesync.sinks.tables import write_table

        staged = write_table(to_warehouse_types(recent), f"{namespace}.staging", mode="replace")
        merge_into_month_partitions(spark, staged, warehouse_table, f"{out}/merge_staging", observation)
        warehouse_path = spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse_table}").where("col_name = 'Location'").first().data_type
    elif publish:
        merged = publish_warehouse(delta, warehouse, run, f"{namespace}.staging", days_back)
        warehouse_path = f"{out}/warehouse"
        observed = merged.observe(
            observation,
            F.count_if(F.col("_action") == "update").alias("warehouse_updates"),
            F.count_if(F.col("_action") == "insert").alias("warehouse_inserts"),
        )
        to_warehouse_types(observed).write.mode("errorifexists").parquet(warehouse_path)

    if publish:
        merge_counts = observation.get
        if warehouse_table is None:
            warehouse = spark.read.schema(WAREHOUSE_SCHEMA).parquet(warehouse_path)
    if warehouse_table is not None:
        warehouse = spark.table(warehouse_table).drop(MONTH_PARTITION)

    ledger_path = None
    if isinstance(ledger, LedgerLog):
        ledger = added if changed and not stop_after_merge else ledger
    elif changed and not stop_after_merge:
        ledger_path = f"{out}/ledger"
        upserted = merge.upsert_rows(ledger, to_ledger_text(delta))
        if number_appended:
            upserted = assign_new_ords(upserted, ledger)
        upserted.select(*[f.name for f in LEDGER_TEXT_SCHEMA.fields]).write.mode("errorifexists").parquet(ledger_path)
        ledger = spark.read.schema(LEDGER_TEXT_SCHEMA).parquet(ledger_path)

    metrics = reduce(
        DataFrame.unionByName,
        [
            _metric(lookups.services.df, "services_loaded"),
            _metric(lookups.catalog.df, "statuses_loaded"),
            _metric(lookups.patients, "patients_loaded"),
            _metric(lookups.insurers.df, "insurers_loaded"),
            _metric(rows, "rows_extracted"),
            _metric(delta, "delta_rows"),
            _metric(delta, "delta_new", F.col("change") == "new"),
            _metric(delta, "delta_changed", F.col("change") == "changed"),
            _metric(delta, "delta_deleted", F.col("change") == "deleted"),
            _metric(reconcile.filter_recent(delta, run, days_back), "recent_rows"),
            spark.createDataFrame(sorted(merge_counts.items()), "metric string, value long"),
        ],
    ).withColumn("extract_id", F.lit(run.extract_id))
    return SyncResult(run, ledger, warehouse, ledger_path, warehouse_path, delta_path, metrics, merge_counts)


def land_responses(spark: SparkSession, responses: DataFrame, runs: DataFrame, run: Run) -> DataFrame:
    """Land the API pages of a run as its extract and read it back.  A planned slice
    without a page raises before anything is written, because its appointments would
    look deleted."""
    pages = responses.where(F.col("extract_id") == F.lit(run.extract_id))
    planned = date_slices(runs.where(F.col("extract_id") == F.lit(run.extract_id))).select("slice_start")
    fetched = pages.select(F.to_date(parse_timestamp("slice_start")).alias("slice_start")).distinct()
    missing = planned.join(fetched, "slice_start", "left_anti").orderBy("slice_start").take(5)
    if missing:
        raise RunFailed(f"run {run.extract_id} has no page for slices from {', '.join(str(r.slice_start) for r in missing)}")
    path = shared_dir(spark, f"extract-run{run.extract_id}")
    extract_from_responses(pages).write.mode("errorifexists").parquet(path)
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_TEXT_SCHEMA)


def empty_warehouse(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE_SCHEMA)


def first_succeeded_run(runs: DataFrame, extract: DataFrame) -> Run:
    """The succeeded run with the smallest clock that has landed rows."""
    landed = extract.select("extract_id").distinct()
    first = (
        runs.where(F.col("status") == preset.SUCCEEDED)
        .join(landed, "extract_id", "left_semi")
        .orderBy("as_of", "extract_id")
        .select("extract_id")
        .take(1)
    )
    if not first:
        raise ValueError("no succeeded run has landed rows")
    return resolve_run(runs, extract_id=first[0].extract_id)


def initial_load(spark: SparkSession, extract: DataFrame, runs: DataFrame, lookups: snapshot.Lookups, out_dir: str | None = None) -> SyncResult:
    """First load: no stored ledger or warehouse; every row of the first succeeded
    extract is new.  The recency filter is off so the warehouse gets every row."""
    run = first_succeeded_run(runs, extract)
    return sync_run(
        spark, extract, runs, empty_ledger(spark), empty_warehouse(spark), lookups, run=run, days_back=None, out_dir=out_dir
    )


# Partition column of a month-partitioned warehouse: the first day of the start
# month.  Changes cluster in the run window, so a delta touches few months.
MONTH_PARTITION = "start_month"


def start_month(df: DataFrame) -> DataFrame:
    """Add the month partition column derived from ``StartDate``."""
    return df.withColumn(MONTH_PARTITION, F.trunc(F.to_date("StartDate"), "month"))


def create_month_partitioned(spark: SparkSession, warehouse: DataFrame, table: str) -> DataFrame:
    """Create catalog table ``table`` from typed warehouse rows, partitioned by
    start month.  The namespace must exist."""
    from tablesync.sinks.tables import check_destination

    check_destination(spark, table)
    start_month(warehouse).write.mode("errorifexists").format("parquet").partitionBy(MONTH_PARTITION).saveAsTable(table)
    return spark.table(table)


def merge_into_month_partitions(
    spark: SparkSession, source: DataFrame, table: str, staging_path: str, observation: Observation | None = None
) -> list:
    """Merge one-row-per-ID ``source`` into the month-partitioned catalog ``table``,
    rewriting only the months the merge can change.

    A month is touched when a source row starts in it or when a target row with a
    source key does (the row may move to another month).  The touched months are
    few and bounded by the calendar, so their list reaches the driver and prunes
    the target scan.  The merged rows of those months are written to
    ``staging_path`` first, because a table cannot be overwritten from a plan that
    reads it; then ``INSERT OVERWRITE`` with dynamic partitions replaces exactly
    those months.  Returns the months rewritten.
    """
    target = spark.table(table)
    keys = source.select("ID").distinct()
    months = (
        start_month(source)
        .select(MONTH_PARTITION)
        .unionByName(target.join(keys, "ID", "left_semi").select(MONTH_PARTITION))
        .distinct()
        .collect()
    )
    touched = [r[MONTH_PARTITION] for r in months]
    if not touched:
        return []
    in_touched = F.col(MONTH_PARTITION).isin([m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col(MONTH_PARTITION).isNull()
    part = target.where(in_touched).drop(MONTH_PARTITION)
    part = part.withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMESTAMP_COLUMNS})
    src = source.withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMESTAMP_COLUMNS})
    merged = merge.merge_stored(src, part)
    if observation is not None:
        merged = merged.observe(
            observation,
            F.count_if(F.col("_action") == "update").alias("warehouse_updates"),
            F.count_if(F.col("_action") == "insert").alias("warehouse_inserts"),
        )
    start_month(to_warehouse_types(merged)).write.mode("errorifexists").parquet(staging_path)
    staged = f"staged_{uuid.uuid4().hex[:12]}"
    spark.read.parquet(staging_path).createOrReplaceTempView(staged)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {cols} FROM {staged}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(staged)
    spark.catalog.refreshTable(table)
    return touched
