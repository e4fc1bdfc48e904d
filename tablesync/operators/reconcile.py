"""Reconciling one complete extract with the stored ledger.

What one run does to one key:

* in the extract only: inserted;
* in both: coalesced (extract values win unless missing), whatever the stored date;
* only in the ledger, with a stored start inside the run window: tombstoned;
* only in the ledger, outside the window or unparseable: untouched, not returned.

The ledger is never pruned by date before the key join, because appointments move
between dates.  Keys are normalized on both sides on entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.functions.dates import parse_timestamp
from tablesync.functions.text import normalize_id
from tablesync.operators.dedupe import keep_greatest
from tablesync.operators.lookups import flag_likely
from tablesync.sources.runs import Run, wall_clock


def filter_window(ledger: DataFrame, run: Run, column: str = "StartDate") -> DataFrame:
    """Rows whose parsed ``column`` lies in the run window, both ends inclusive.
    A missing column gives no rows."""
    if column not in ledger.columns:
        return ledger.limit(0)
    ts = parse_timestamp(column) if dict(ledger.dtypes)[column] == "string" else F.col(column)
    return ledger.where(run.in_window(ts))


def recent_bounds(run: Run, days_back: int) -> tuple:
    """Midnight of the clock's day minus ``days_back`` days, and the midnight that
    ends the clock's day."""
    import datetime as dt

    day = dt.datetime(run.as_of.year, run.as_of.month, run.as_of.day)
    return day - dt.timedelta(days=days_back), day + dt.timedelta(days=1)


def filter_recent(df: DataFrame, run: Run, days_back: int | None = preset.RECENT_DAYS, column: str = "LastModifiedDate") -> DataFrame:
    """Rows whose ``column`` lies in the recency range, both ends inclusive; nulls
    drop.  ``days_back=None`` turns the filter off.  A missing column raises."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} is required to filter recent rows")
    if days_back is None:
        return df
    lo, hi = recent_bounds(run, days_back)
    ts = F.col(column).cast("timestamp_ntz")
    return df.where(ts.between(wall_clock(lo), wall_clock(hi)))


def extract_keys(extract: DataFrame) -> DataFrame:
    """Distinct non-null normalized keys of an extract."""
    return extract.select(normalize_id("ID").alias("ID")).where(F.col("ID").isNotNull()).distinct()


def ledger_key_state(ledger: DataFrame, run: Run) -> DataFrame:
    """Per normalized ledger key: whether any of its rows starts in the window."""
    keyed = ledger.select(
        normalize_id("ID").alias("ID"),
        F.coalesce(run.in_window(parse_timestamp("StartDate")), F.lit(False)).alias("_in"),
    ).where(F.col("ID").isNotNull())
    return keyed.groupBy("ID").agg(F.max("_in").alias("in_window"))


def find_deleted(ledger: DataFrame, extract_run_rows: DataFrame, run: Run) -> DataFrame:
    """Distinct ledger keys with a row in the window that the extract lacks."""
    in_window = filter_window(ledger, run).select(normalize_id("ID").alias("ID")).where(F.col("ID").isNotNull())
    return in_window.distinct().join(extract_keys(extract_run_rows), "ID", "left_anti")


def impacted_keys(ledger: DataFrame, extract_run_rows: DataFrame, run: Run) -> DataFrame:
    """Every extract key plus every tombstone candidate, with ``in_extract``.

    One full outer join of the two distinct key sets replaces the union of the
    extract keys with the anti join that finds candidates.
    """
    ext = extract_keys(extract_run_rows).withColumn("in_extract", F.lit(True))
    led = ledger_key_state(ledger, run).where("in_window").select("ID")
    both = ext.join(led, "ID", "full")
    return both.select("ID", F.coalesce("in_extract", F.lit(False)).alias("in_extract"))


def filter_by_keys(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Ledger rows whose normalized key is among ``keys``, whatever their date."""
    keyed = ledger.withColumn("_key", normalize_id("ID"))
    return keyed.join(keys, F.col("_key") == keys["ID"], "left_semi").select("_key", *ledger.columns)


def touched_rows(ledger: DataFrame, extract_run_rows: DataFrame, run: Run) -> DataFrame:
    """The ledger rows that a run can change, untyped, possibly with others.

    Rows inside the run's window always belong.  A row outside it belongs if its key is in the
    extract or has another row inside, which two narrow columns tell.  Such keys are those of
    moved appointments; a bitmap of them picks their rows, so no full row is shuffled for it.
    """
    inside = F.coalesce(run.in_window(parse_timestamp("StartDate")), F.lit(False))
    keyed = ledger.withColumns({"_key": normalize_id("ID"), "_inside": inside}).where(F.col("_key").isNotNull())
    state = keyed.groupBy("_key").agg(F.max("_inside").alias("_any"), F.min("_inside").alias("_all")).where(~F.col("_all"))
    listed = extract_keys(extract_run_rows).select(F.col("ID").alias("_key"), F.lit(True).alias("_listed"))
    moved = state.join(listed, "_key", "left").where("_any or _listed").select("_key")
    return flag_likely(keyed, F.col("_key"), moved, "_moved").where("_inside or _moved").select(*ledger.columns)


def latest_extract_rows(extract_run_rows: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One extract row per normalized key: greatest parsed ``LastModifiedDate``
    (nulls last), then greatest ``landed_at``, then greatest raw status."""
    df = extract_run_rows.withColumn("_raw_status", F.col("ConfirmationStatus")).withColumn("ID", normalize_id("ID"))
    order = [parse_timestamp("LastModifiedDate"), F.col("landed_at"), F.col("_raw_status")]
    rest = payload if payload is not None else [c for c in df.columns if c != "ID"]
    return keep_greatest(df, "ID", order, rest)


def key_outcomes(ledger: DataFrame, extract_run_rows: DataFrame, run: Run) -> DataFrame:
    """Per key: ``inserted``, ``coalesced`` or ``tombstoned`` for this run."""
    ext = extract_keys(extract_run_rows).withColumn("_e", F.lit(True))
    led = ledger_key_state(ledger, run).withColumn("_l", F.lit(True))
    both = ext.join(led, "ID", "full")
    outcome = (
        F.when(F.col("_e") & F.col("_l"), F.lit("coalesced"))
        .when(F.col("_e"), F.lit("inserted"))
        .when(F.col("in_window"), F.lit("tombstoned"))
    )
    return both.select("ID", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def coalesce_sides(extract_side: DataFrame, ledger_side: DataFrame, columns: list[str], keep: str = "touched") -> DataFrame:
    """Full outer join by ``ID``; each column from the extract unless null there.

    ``extract_side`` and ``ledger_side`` hold one row per ``ID``; ``ledger_side``
    carries ``in_window``.  With ``keep='touched'`` only keys in the extract or
    with a stored row in the window are returned (the impacted keys).
    Columns present on one side only are kept from that side.
    """
    e = extract_side.select("ID", F.lit(True).alias("in_extract"), *[F.col(c).alias(f"_e_{c}") for c in columns if c in extract_side.columns])
    l_cols = [c for c in columns if c in ledger_side.columns]
    extra = ["in_window"] if "in_window" in ledger_side.columns else []
    l = ledger_side.select("ID", F.lit(True).alias("in_ledger"), *extra, *[F.col(c).alias(f"_l_{c}") for c in l_cols])
    j = e.join(l, "ID", "full")
    out = [
        "ID",
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
    ]
    if extra:
        out.append(F.coalesce("in_window", F.lit(False)).alias("in_window"))
    for c in columns:
        sides = [f"_e_{c}"] if c in extract_side.columns else []
        sides += [f"_l_{c}"] if c in ledger_side.columns else []
        out.append(F.coalesce(*[F.col(s) for s in sides]).alias(c) if sides else F.lit(None).alias(c))
    res = j.select(*out)
    if keep == "touched" and extra:
        res = res.where(F.col("in_extract") | F.col("in_window"))
    return res


def mark_deleted(df: DataFrame, deleted_flag: str | None = None, deleted_keys: DataFrame | None = None) -> DataFrame:
    """Listed rows get status Deleted; then every Deleted row gets ``Done`` 0 and
    ``Time`` 0.0.  Rows are listed by a boolean column or by a key DataFrame."""
    if deleted_keys is not None:
        listed = deleted_keys.select(F.col("ID").alias("_dk"), F.lit(True).alias("_listed"))
        df = df.join(listed, F.col("ID") == F.col("_dk"), "left").drop("_dk")
        deleted_flag = "_listed"
    flag = F.coalesce(F.col(deleted_flag), F.lit(False)) if deleted_flag else F.lit(False)
    status = F.when(flag, F.lit(preset.DELETED_STATUS)).otherwise(F.col("ConfirmationStatus"))
    df = df.withColumn("ConfirmationStatus", status)
    is_deleted = F.coalesce(F.col("ConfirmationStatus") == preset.DELETED_STATUS, F.lit(False))
    df = df.withColumns(
        {
            "Done": F.when(is_deleted, F.lit(0)).otherwise(F.col("Done")).cast("int"),
            "Time": F.when(is_deleted, F.lit(0.0)).otherwise(F.col("Time")).cast("double"),
        }
    )
    return df.drop("_listed") if deleted_keys is not None else df
