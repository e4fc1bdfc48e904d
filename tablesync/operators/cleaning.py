"""Row cleaning and shaping operators.

Each takes a DataFrame and returns one; columns a step names but the input lacks
are skipped, as the source tables do not always carry every column.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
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
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablesync import preset
from tablesync.functions.dates import parse_timestamp, parse_us_date
from tablesync.functions.numbers import coerce_number
from tablesync.functions.render import export_text, plain_text
from tablesync.functions.text import blank_to_null, normalize_status, strip_chars, title_case, trim
from tablesync.schema import EXPORT_COLUMNS, KEY, export_type


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def present(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


def drop_null_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Drop rows whose key is null or exactly empty text (spaces-only keys stay)."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def blank_to_null_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exactly empty text becomes null in every text column (or the given ones)."""
    cols = present(df, columns) if columns is not None else string_columns(df)
    return df.withColumns({c: blank_to_null(c) for c in cols})


def strip_chars_all(df: DataFrame, chars: str = preset.STRIP_CHARACTERS, columns: list[str] | None = None) -> DataFrame:
    """Remove the given characters from every text column (or the given ones)."""
    cols = present(df, columns) if columns is not None else string_columns(df)
    return df.withColumns({c: strip_chars(c, chars) for c in cols})


def trim_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip surrounding Unicode white space; absent columns are skipped."""
    cols = present(df, columns if columns is not None else preset.TRIM_COLUMNS)
    return df.withColumns({c: trim(c) for c in cols})


def title_case_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Title-case name-like columns; absent columns are skipped."""
    cols = present(df, columns if columns is not None else preset.TITLE_COLUMNS)
    return df.withColumns({c: title_case(c) for c in cols})


def normalize_status_column(df: DataFrame, column: str = "ConfirmationStatus") -> DataFrame:
    return df.withColumn(column, normalize_status(column)) if column in df.columns else df


def parse_timestamp_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = present(df, columns if columns is not None else preset.DATETIME_COLUMNS)
    return df.withColumns({c: parse_timestamp(c) for c in cols})


def conform_columns(df: DataFrame, columns: list[str] = EXPORT_COLUMNS, typed: bool = True) -> DataFrame:
    """Exactly ``columns`` in order, matched by name: missing ones are added as
    typed nulls, extras dropped, present ones keep their values."""
    out = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast(export_type(c) if typed else StringType()).alias(c))
    return df.select(*out)


Converter = DataType | Callable[[Column], Column]


def convert_to(c: Column, source: DataType, target: DataType) -> Column:
    """Convert one column; text dates parse month first and text numbers read as
    decimals, so ``'10.0'`` gives 10 and unreadable values give null."""
    if isinstance(source, StringType):
        if isinstance(target, (TimestampNTZType, TimestampType)):
            return parse_timestamp(c).cast(target)
        if isinstance(target, DateType):
            return F.coalesce(parse_us_date(c), F.to_date(parse_timestamp(c)))
        if isinstance(target, (IntegerType, LongType, ShortType)):
            n = F.when(coerce_number(c).isNotNull(), trim(c).try_cast("decimal(38,18)"))
            return F.when(n == F.floor(n), n.try_cast(target))
        if isinstance(target, (DoubleType, FloatType)):
            return coerce_number(c).cast(target)
    return c.try_cast(target)


def convert_columns(df: DataFrame, mapping: Mapping[str, Converter]) -> DataFrame:
    """Apply a per-column type or column function; absent columns are skipped.

    A type converts with ``try_cast`` (bad values become null); a function gets the
    column and returns its new value.  A mapping that cannot be applied raises an
    error naming the column.
    """
    exprs = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, conv in mapping.items():
        if name not in df.columns:
            continue
        try:
            if isinstance(conv, DataType):
                exprs[name] = convert_to(F.col(name), types[name], conv)
            else:
                exprs[name] = conv(F.col(name))
            df.select(exprs[name].alias(name)).schema  # analysis names bad mappings here
        except Exception as exc:
            raise ValueError(f"cannot convert column {name!r}: {exc}") from exc
    return df.withColumns(exprs)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert columns to the types of ``schema``; absent columns are skipped."""
    return convert_columns(df, {f.name: f.dataType for f in schema.fields})


CONTRACT_TYPES = {"string": StringType(), "integer": LongType(), "float": DoubleType(), "datetime": TimestampNTZType(), "date": DateType()}


def contract_schema(contract: str) -> StructType:
    """Types from a JSON contract ``{"columns": [{"name": ..., "target_type": ...}]}``.
    A type is one of ``CONTRACT_TYPES``, with or without the suffix ``_nullable``; any
    other raises an error naming the column."""
    schema = StructType()
    for column in json.loads(contract)["columns"]:
        target = CONTRACT_TYPES.get(column["target_type"].removesuffix("_nullable"))
        if target is None:
            raise ValueError(f"column {column['name']!r} has unknown type {column['target_type']!r}")
        schema = schema.add(column["name"], target)
    return schema


def to_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column as canonical text, null as empty text."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[plain_text(c, types[c]).alias(c) for c in cols])


def to_export_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column in the ledger's text forms, null as empty text."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[export_text(c, types[c]).alias(c) for c in cols])
