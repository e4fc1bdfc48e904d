"""Deduplication: exact repeats, last row per key and newest version per key.

All keep-one-per-key operators use a grouped ``max`` over a struct whose leading
fields are the ordering keys and whose trailing fields are the payload.  The
aggregate combines map-side, so the shuffle carries at most one row per key and
partition, a hot key never gathers all its rows in one task, and the result is
deterministic because the struct order is total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats; nulls equal nulls, text compares exactly."""
    return df.distinct()


def keep_greatest(df: DataFrame, key: str | list[str], order: list[Column | str], payload: list[str] | None = None) -> DataFrame:
    """One row per non-null key: the row greatest by ``order`` (nulls lowest),
    remaining ties broken by the payload values.  Output: key, then payload."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = payload if payload is not None else [c for c in df.columns if c not in keys]
    named = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    best = F.max(F.struct(*named, *[F.col(c) for c in rest])).alias("_w")
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def dedupe_keep_last(df: DataFrame, key: str = "ID", order: str = "_ord") -> DataFrame:
    """One row per key, the last in row order (greatest ``order``)."""
    return keep_greatest(df, key, [order], [c for c in df.columns if c != key])


def latest_per_key(typed: DataFrame, key: str = "ID") -> DataFrame:
    """Newest version per key: greatest ``LastModifiedDate``, then ``StartDate``
    (nulls last in both), then ``extract_id``, then ``landed_at``."""
    order = ["LastModifiedDate", "StartDate", "extract_id", "landed_at"]
    payload = ["extract_id", "LastModifiedDate", "StartDate", "ConfirmationStatus"]
    rest = [c for c in typed.columns if c not in {key, *payload}]
    out = keep_greatest(typed, key, order, payload + rest)
    return out.select(key, *payload)
