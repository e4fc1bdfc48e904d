"""Keyed writes computed as DataFrames: warehouse merge, ledger upsert, upsert
planning and column updates.

Plain Parquet has no ``MERGE INTO``, and overwriting a path that the plan reads
destroys it, so each operator returns the new table state and the caller writes
it to a new location.  Rows whose key is null take no part in a keyed join: they
carry spread-out join keys that match nothing, so they never gather in one shuffle
partition and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync import preset
from tablesync.functions.text import normalize_id
from tablesync.operators.dedupe import keep_greatest
from tablesync.operators.lookups import Checked, check_size, flag_likely, join_key
from tablesync.schema import EXPORT_COLUMNS, KEY

MERGE_COMPARE_COLUMNS = [c for c in EXPORT_COLUMNS if c not in preset.FINGERPRINT_EXCLUDED]


def match_key(c: str = KEY) -> Column:
    """Key used to match stored and incoming rows: trimmed, trailing dot-zeros
    removed; blank keys match nothing."""
    return F.nullif(normalize_id(c), F.lit(""))


def _require(df: DataFrame, column: str, what: str) -> None:
    if column not in df.columns:
        raise ValueError(f"{what} has no key column {column!r}")


def latest_source_rows(source: DataFrame) -> DataFrame:
    """One source row per ID: greatest LastModifiedDate, then StartDate (nulls
    last), then greatest ``_ord``."""
    order = ["LastModifiedDate", "StartDate"] + (["_ord"] if "_ord" in source.columns else [])
    return keep_greatest(source, KEY, order, [c for c in source.columns if c != KEY])


def _same(a: Column, b: Column, text: bool) -> Column:
    if text:
        return F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit(""))
    return a.eqNullSafe(b)


def merge_changed(
    source: DataFrame, target: DataFrame, compare: list[str] = MERGE_COMPARE_COLUMNS, with_action: bool = False
) -> DataFrame:
    """Merge one-row-per-ID ``source`` into ``target``: a matched row whose compared
    columns differ takes all non-key source values (nulls included), a new ID is
    inserted, other target rows stay.  Never deletes.  Text columns treat null as
    empty text; other types compare by value with null equal only to null."""
    _require(source, KEY, "merge source")
    _require(target, KEY, "merge target")
    types = {f.name: f.dataType for f in target.schema.fields}
    cols = [c for c in target.columns if c != KEY]
    s = source.select(
        KEY,
        F.lit(True).alias("_s"),
        *[(F.col(c) if c in source.columns else F.lit(None)).cast(types[c]).alias(f"_s_{c}") for c in cols],
    )
    t = target.select(KEY, F.lit(True).alias("_t"), *[F.col(c).alias(f"_t_{c}") for c in cols])
    j = s.join(t, KEY, "full")
    differs = F.lit(False)
    for c in compare:
        if c == KEY or c not in types:
            continue
        differs = differs | ~_same(F.col(f"_s_{c}"), F.col(f"_t_{c}"), isinstance(types[c], StringType))
    take_source = F.col("_s").isNotNull() & (F.col("_t").isNull() | differs)
    action = (
        F.when(F.col("_s").isNotNull() & F.col("_t").isNull(), F.lit("insert"))
        .when(take_source, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    extra = [action.alias("_action")] if with_action else []
    return j.select(
        KEY,
        *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols],
        *extra,
    )


def merge_stored(source: DataFrame, target: DataFrame) -> DataFrame:
    """:func:`merge_changed` with ``_action``, for a source that is stored and so cheap to read twice.

    Only target rows whose ID is likely in the source are joined; the others stay as they are
    and aren't shuffled.
    """
    marked = flag_likely(target, F.col(KEY), source.select(KEY), "_likely")
    merged = merge_changed(source, marked.where("_likely").drop("_likely"), with_action=True)
    return merged.unionByName(marked.where("not _likely").drop("_likely").withColumn("_action", F.lit("keep")))


def _keyed(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key`` and the join-key pair ``(_kf, _kv)``; rows without a key get a
    spread-out pair that matches nothing."""
    with_key = df.withColumn("_key", match_key(key))
    kf, kv = join_key(F.col("_key"), F.struct(*[F.col(c) for c in df.columns]))
    return with_key.select("*", kf, kv)


def _key_side(df: DataFrame) -> DataFrame:
    """A one-row-per-key side for joining with :func:`_keyed` rows."""
    return df.where(F.col("_key").isNotNull()).select(F.lit(False).alias("_kf"), F.col("_key").alias("_kv"), *[c for c in df.columns if c != "_key"])


def split_upsert(source: DataFrame, stored: DataFrame, key: str = KEY) -> DataFrame:
    """Plan a keyed upsert: each source row is an ``update`` of the stored row with
    the smallest matching ``_ord``, or an ``append``.  A stored table without the
    key column makes every row an append."""
    _require(source, key, "upsert source")
    if key not in stored.columns:
        return source.select(key, F.lit("append").alias("action"), F.lit(None).cast("long").alias("target_ord"))
    first = (
        stored.select(match_key(key).alias("_key"), "_ord")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min("_ord").alias("target_ord"))
    )
    planned = _keyed(source, key).join(_key_side(first), ["_kf", "_kv"], "left")
    action = F.when(F.col("target_ord").isNotNull(), F.lit("update")).otherwise(F.lit("append"))
    return planned.select(key, action.alias("action"), "target_ord")


def upsert_rows(stored: DataFrame, source: DataFrame, key: str = KEY, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Replace every stored row whose key matches a source row, append the rest,
    keep all others.  A matched source row takes the smallest ``_ord`` it replaces
    (duplicate stored keys collapse to one row); unmatched source rows get a null
    ``_ord``.  Columns are matched by name; an empty source changes nothing.  While the source
    has few enough keys to broadcast, stored rows are not shuffled; with more keys, only those
    that likely match are."""
    _require(source, key, "upsert source")
    _require(stored, key, "upsert target")
    src_keys = check_size(source.select(match_key(key).alias("_key")).where("_key is not null").distinct())
    others = None
    if not src_keys.small:
        marked = flag_likely(stored, match_key(key), src_keys.df, "_likely")
        stored, others = (marked.where(part).drop("_likely") for part in ("_likely", "not _likely"))
    kept = _keyed(stored, key).join(Checked(_key_side(src_keys.df), src_keys.small).hinted(), ["_kf", "_kv"], "left_anti")
    replaced = stored.select(match_key(key).alias("_key"), "_ord").join(src_keys.hinted(), "_key", "left_semi")
    first = replaced.groupBy("_key").agg(F.min("_ord").alias("_ord"))
    incoming = _keyed(source, key).join(_key_side(first), ["_kf", "_kv"], "left")

    def shape(df: DataFrame) -> DataFrame:
        return df.select("_ord", *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in columns])

    upserted = shape(kept).unionByName(shape(incoming))
    return upserted if others is None else upserted.unionByName(shape(others))


def update_columns(
    stored: DataFrame,
    source: DataFrame,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    key: str = KEY,
) -> DataFrame:
    """Overwrite chosen columns of stored rows from source rows matched by key.

    The columns are ``include`` (default: every source column but the key) minus
    ``exclude``, restricted to columns the target has.  Unmatched and blank-key
    rows keep their values; duplicate stored keys all take the same values.
    """
    _require(source, key, "update source")
    _require(stored, key, "update target")
    chosen = [c for c in (include if include is not None else source.columns) if c != key]
    chosen = [c for c in chosen if c not in set(exclude or []) and c in stored.columns and c in source.columns]
    src = keep_greatest(source.withColumn("_key", match_key(key)), "_key", [F.lit(0)], chosen).select(
        "_key", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in chosen]
    )
    joined = _keyed(stored, key).join(_key_side(src), ["_kf", "_kv"], "left")
    return joined.withColumns(
        {c: F.when(F.col("_hit").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in chosen}
    ).select(*stored.columns)
