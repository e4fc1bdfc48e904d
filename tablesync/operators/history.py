"""Run history: how appointments change from one succeeded run to the next.

Per run and key the extract is reduced to one row (newest modification, then
latest landing, then greatest raw status).  The runs table is tiny (a few runs a
day), so run order numbers are computed on it and broadcast once a bounded row
count confirms it is small.  Each key then holds
at most one row per run, so the per-key windows below stay small even for a key
that recurs in every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.functions.dates import parse_timestamp
from tablesync.functions.text import normalize_id, normalize_status
from tablesync.operators.dedupe import keep_greatest
from tablesync.operators.lookups import check_size


def _hint(small_table: DataFrame):
    """Broadcast hint for tables derived from ``small_table`` (never larger than
    it) when a bounded row count proves it small; otherwise leave the join to the
    planner.  The runs table is checked, not the run sequence, because the
    sequence also reads the extract to find landed runs."""
    if check_size(small_table).small:
        return F.broadcast
    return lambda df: df


def run_sequence(runs: DataFrame, extract: DataFrame) -> DataFrame:
    """Succeeded runs that have rows in ``extract``, numbered 1.. by ``as_of``.

    The window has no partition key on purpose: it runs over the runs table, a
    handful of rows per day, never over appointment rows.
    """
    present = extract.select("extract_id").distinct()
    ok = runs.where(F.col("status") == preset.SUCCEEDED).join(present, "extract_id", "left_semi")
    order = Window.orderBy("as_of", "extract_id")
    return ok.select("extract_id", "as_of", F.row_number().over(order).alias("seq"))


def per_run_states(extract: DataFrame, seq: DataFrame, hint=None) -> DataFrame:
    """One row per run and normalized key: ``ID, extract_id, seq, as_of, state,
    modified``, where ``state`` is the normalized status."""
    keyed = (
        extract.join((hint or _hint(seq))(seq), "extract_id", "inner")
        .withColumn("ID", normalize_id("ID"))
        .withColumn("modified", parse_timestamp("LastModifiedDate"))
    )
    best = keep_greatest(
        keyed,
        ["ID", "extract_id"],
        [F.col("modified"), F.col("landed_at"), F.col("ConfirmationStatus")],
        ["seq", "as_of", "ConfirmationStatus", "modified"],
    )
    return best.select(
        "ID",
        "extract_id",
        "seq",
        "as_of",
        normalize_status("ConfirmationStatus").alias("state"),
        "modified",
    )


def change_history(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Validity intervals of each key's status across the succeeded runs.

    A version is a maximal stretch of consecutive runs in which the key is present
    with the same status.  ``valid_from`` is the stretch's first run; ``valid_to``
    the next run in which the key is absent or changed, null at the last run.
    """
    seq = run_sequence(runs, extract)
    hint = _hint(runs)
    states = per_run_states(extract, seq, hint)
    w = Window.partitionBy("ID").orderBy("seq")
    prev_seq = F.lag("seq").over(w)
    prev_state = F.lag("state").over(w)
    starts = (prev_seq.isNull() | (prev_seq != F.col("seq") - 1) | ~prev_state.eqNullSafe(F.col("state"))).cast("int")
    marked = states.withColumn("_start", starts).withColumn("_version", F.sum("_start").over(w))
    versions = marked.groupBy("ID", "_version").agg(
        F.min(F.struct("seq", "as_of", "state")).alias("_first"), F.max("seq").alias("_last")
    )
    ends = seq.select((F.col("seq") - 1).alias("_last"), F.col("as_of").alias("valid_to"))
    return versions.join(hint(ends), "_last", "left").select(
        "ID",
        F.col("_first.as_of").alias("valid_from"),
        "valid_to",
        F.col("_first.state").alias("ConfirmationStatus"),
    )


def _neighbours(extract: DataFrame, runs: DataFrame):
    seq = run_sequence(runs, extract)
    hint = _hint(runs)
    states = per_run_states(extract, seq, hint)
    w = Window.partitionBy("ID").orderBy("seq")
    with_next = states.withColumns(
        {
            "_next_seq": F.lead("seq").over(w),
            "_next_state": F.lead("state").over(w),
            "_next_modified": F.lead("modified").over(w),
            "_prev_seq": F.lag("seq").over(w),
        }
    )
    return seq, with_next, hint


def run_changes(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pair of consecutive succeeded runs and key: ``new``, ``gone`` or
    ``changed`` (status or modification time differs); unchanged keys give no row."""
    seq, rows, hint = _neighbours(extract, runs)
    ids = seq.select("seq", "extract_id")
    consecutive = F.col("_next_seq") == F.col("seq") + 1
    changed = consecutive & (
        ~F.col("_next_state").eqNullSafe(F.col("state")) | ~F.col("_next_modified").eqNullSafe(F.col("modified"))
    )
    # Rows of the earlier run: changed, or gone when the next run lacks the key.
    gone = F.col("_next_seq").isNull() | (F.col("_next_seq") > F.col("seq") + 1)
    earlier = rows.where(changed | gone).select(
        "ID",
        F.col("seq").alias("_p"),
        F.when(changed, F.lit("changed")).otherwise(F.lit("gone")).alias("kind"),
    )
    # Rows of the later run that the earlier run lacks: new.
    new = F.col("seq") > 1
    new = new & (F.col("_prev_seq").isNull() | (F.col("_prev_seq") < F.col("seq") - 1))
    later = rows.where(new).select("ID", (F.col("seq") - 1).alias("_p"), F.lit("new").alias("kind"))
    pairs = earlier.unionByName(later)
    prev_ids = hint(ids.select(F.col("seq").alias("_p"), F.col("extract_id").alias("prev_run")))
    next_ids = hint(ids.select((F.col("seq") - 1).alias("_p"), F.col("extract_id").alias("next_run")))
    return pairs.join(prev_ids, "_p").join(next_ids, "_p").select("prev_run", "next_run", "ID", "kind")


def status_transitions(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pair of consecutive succeeded runs and (from, to) status: the number of
    keys present in both runs.  Same-status pairs are included."""
    seq, rows, hint = _neighbours(extract, runs)
    both = rows.where(F.col("_next_seq") == F.col("seq") + 1)
    counts = both.groupBy(F.col("seq").alias("_p"), F.col("state").alias("from_status"), F.col("_next_state").alias("to_status")).agg(
        F.count(F.lit(1)).alias("appointments")
    )
    ids = seq.select("seq", "extract_id")
    prev_ids = hint(ids.select(F.col("seq").alias("_p"), F.col("extract_id").alias("prev_run")))
    next_ids = hint(ids.select((F.col("seq") - 1).alias("_p"), F.col("extract_id").alias("next_run")))
    return counts.join(prev_ids, "_p").join(next_ids, "_p").select(
        "prev_run", "next_run", "from_status", "to_status", "appointments"
    )


def next_runs(runs: DataFrame) -> DataFrame:
    """Each run with the id and clock of the run that follows it (failed or not).
    A window over the runs table only."""
    later = Window.orderBy(F.unix_micros(F.col("as_of").cast("timestamp"))).rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.struct("as_of", "extract_id")).over(later)
    return runs.select("extract_id", following["extract_id"].alias("next_run"), following["as_of"].alias("next_as_of"))


def late_arrivals(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract rows that landed at or after the next run's clock."""
    nxt = _hint(runs)(next_runs(runs).where(F.col("next_run").isNotNull()))
    return (
        extract.join(nxt, "extract_id", "inner")
        .where(F.col("landed_at") >= F.col("next_as_of"))
        .select("extract_id", "ID", "landed_at", "next_run")
    )


def failed_run_rows(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of failed runs, counted per run and slice: the quarantine report."""
    bad = _hint(runs)(runs.where(F.col("status") == preset.FAILED).select("extract_id"))
    return extract.join(bad, "extract_id", "left_semi").groupBy("extract_id", "slice_start").agg(
        F.count(F.lit(1)).alias("rows")
    )
