"""Rendering typed values as text, for text sinks, comparisons and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablesync.functions.text import ColumnOrName, _col

EXPORT_TIMESTAMP_FORMAT = "MM/dd/yyyy HH:mm:ss"
EXPORT_DATE_FORMAT = "MM/dd/yyyy"


def double_text(c: ColumnOrName) -> Column:
    """Shortest decimal that reads back to the same double, positional, with at
    least one fractional digit: 1.5, 0.0, 0.25, 10000000.0, 0.00025.

    Spark renders doubles below 1e-3 or from 1e7 in scientific notation; those are
    rewritten from the mantissa digits and exponent.
    """
    s = _col(c).cast("string")
    sci = s.contains("E")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    # exponent >= 0: integer part is the first exponent+1 digits, zero padded.
    int_len = exponent + 1
    big = F.when(
        F.length(digits) <= int_len,
        F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(F.substring(digits, F.lit(1), int_len), F.lit("."), F.substring(digits, int_len + 1, F.lit(1 << 20)))
    )
    # exponent < 0: zeros after the point, then the digits without trailing zeros.
    small = F.concat(
        F.lit("0."),
        F.repeat(F.lit("0"), -exponent - 1),
        F.regexp_replace(digits, "0+$", ""),
    )
    rebuilt = F.concat(sign, F.when(exponent >= 0, big).otherwise(small))
    return F.when(sci, rebuilt).otherwise(s)


def _is_timestamp(t: DataType) -> bool:
    return isinstance(t, (TimestampType, TimestampNTZType))


def plain_text(c: ColumnOrName, dtype: DataType) -> Column:
    """Canonical text of a typed value, null as empty text.

    Timestamps as ``YYYY-MM-DD HH:MM:SS`` with a fraction only when it is not zero,
    dates as ``YYYY-MM-DD``, integers as digits, doubles as :func:`double_text`.
    """
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        text = double_text(col.cast("double"))
    elif _is_timestamp(dtype):
        text = col.cast("timestamp_ntz").cast("string") if isinstance(dtype, TimestampType) else col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def export_text(c: ColumnOrName, dtype: DataType) -> Column:
    """Text form used by the ledger: timestamps ``MM/DD/YYYY HH:MM:SS``, dates
    ``MM/DD/YYYY``, numbers as in :func:`plain_text`; null as empty text."""
    col = _col(c)
    if _is_timestamp(dtype):
        text = F.date_format(col, EXPORT_TIMESTAMP_FORMAT)
    elif isinstance(dtype, DateType):
        text = F.date_format(col, EXPORT_DATE_FORMAT)
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = double_text(col.cast("double"))
    elif isinstance(dtype, (IntegerType, LongType, ShortType, StringType)):
        text = col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def fingerprint(columns: list[tuple[str, DataType]]) -> Column:
    """MD5 (32 lower-case hex digits) of the values' :func:`plain_text` forms joined
    with no separator, so ``'ab' + 'c'`` equals ``'a' + 'bc'``."""
    return F.md5(F.concat(*[plain_text(name, dtype) for name, dtype in columns]))


def row_hash(columns: list[tuple[str, DataType]]) -> Column:
    """64-bit hash of the values' :func:`plain_text` forms, null equal to empty
    text.  Each value is prefixed with its length, so ``('ab', 'c')`` and ``('a',
    'bc')`` differ.  Comparing hashes instead of values shrinks a wide comparison
    to one long per row."""
    parts = []
    for name, dtype in columns:
        text = plain_text(name, dtype)
        parts += [F.length(text), text]
    return F.xxhash64(*parts)
