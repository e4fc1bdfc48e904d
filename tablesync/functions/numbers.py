"""Numeric reading of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.text import ColumnOrName, trim

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction) and an optional exponent.  NaN and Infinity are not numbers here.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_number(c: ColumnOrName) -> Column:
    """Text to double; anything that is not a plain decimal number gives null."""
    text = trim(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def whole_number(c: ColumnOrName) -> Column:
    """Text to int when it reads as a whole number in range, else null."""
    n = coerce_number(c)
    return F.when((n == F.floor(n)) & (F.abs(n) <= F.lit(2147483647.0)), n.cast("int"))


def truncated_int(c: ColumnOrName, default: int = 0) -> Column:
    """Text read as a number and truncated toward zero; unreadable text gives
    ``default``."""
    n = coerce_number(c)
    in_range = F.abs(n) <= F.lit(2147483647.0)
    return F.coalesce(F.when(in_range, n.cast("int")), F.lit(default))
