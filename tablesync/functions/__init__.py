"""Column expressions: text cleaning, identifiers, dates, numbers and text rendering."""

from tablesync.functions.dates import (
    completed_hours,
    iso_week,
    month_label,
    parse_timestamp,
    parse_us_date,
    week_range_label,
)
from tablesync.functions.numbers import coerce_number, whole_number
from tablesync.functions.render import (
    double_text,
    export_text,
    fingerprint,
    plain_text,
)
from tablesync.functions.text import (
    blank_to_null,
    normalize_id,
    normalize_status,
    strip_chars,
    title_case,
    trim,
)

__all__ = [
    "blank_to_null",
    "coerce_number",
    "completed_hours",
    "double_text",
    "export_text",
    "fingerprint",
    "iso_week",
    "month_label",
    "normalize_id",
    "normalize_status",
    "parse_timestamp",
    "parse_us_date",
    "plain_text",
    "strip_chars",
    "title_case",
    "trim",
    "week_range_label",
    "whole_number",
]
