"""Date and time expressions over wall-clock values.

Raw dates arrive as text in several shapes.  They are parsed month first into
``timestamp_ntz`` once, and everything downstream stays typed.  The session time
zone must be UTC (see :func:`tablesync.config.prepare_session`), because Spark's
format-driven parsing and rendering go through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync import preset
from tablesync.functions.text import ColumnOrName, _col, trim

# Month-first text forms tried after ISO, in order, each with the text shape it
# accepts.  Only text of the right shape reaches the parser: a failed parse is an
# exception inside Spark, which costs far more than the shape test.
US_TIMESTAMP_FORMATS = {
    "M/d/yyyy h:mm:ss a": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} ?[AaPp][Mm]$",
    "M/d/yyyy H:mm:ss": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
}
_ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}.*)?$"


def parse_timestamp(c: ColumnOrName, formats: dict[str, str] | None = None) -> Column:
    """Parse text month first into ``timestamp_ntz``; null when no form matches.

    Tried in order: ISO date-time with ``T`` or a space (seconds optional) or an ISO
    date alone, then each month-first format.  Surrounding white space is ignored,
    a zone offset is dropped rather than applied, and impossible dates (February
    30, month 13) give null.
    """
    text = trim(c)
    iso = F.when(text.rlike(_ISO_SHAPE), text.try_cast("timestamp_ntz"))
    tried = [iso] + [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))
        for fmt, shape in (formats or US_TIMESTAMP_FORMATS).items()
    ]
    return F.coalesce(*tried)


def parse_us_date(c: ColumnOrName) -> Column:
    """Parse ``M/D/YYYY`` text into a date; anything else gives null."""
    text = trim(c)
    shape = US_TIMESTAMP_FORMATS["M/d/yyyy"]
    return F.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit("M/d/yyyy")).cast("timestamp_ntz")))


def week_start(d: ColumnOrName, start_day: int = preset.WEEK_START_DAY) -> Column:
    """Latest day on or before ``d`` whose weekday (Monday is 0) is ``start_day``."""
    return F.date_sub(_col(d), F.pmod(F.weekday(_col(d)) - F.lit(start_day), F.lit(7)))


def week_range_label(d: ColumnOrName, start_day: int = preset.WEEK_START_DAY) -> Column:
    """Business-week label ``MM/DD-MM/DD/YY`` of a date: the first day's month and
    day, then the last day's month, day and two-digit year."""
    first = week_start(F.to_date(_col(d)), start_day)
    last = F.date_add(first, 6)
    return F.concat(F.date_format(first, "MM/dd"), F.lit("-"), F.date_format(last, "MM/dd/yy"))


def month_label(ts: ColumnOrName) -> Column:
    """``MM/YY`` of a timestamp or date."""
    return F.date_format(_col(ts), "MM/yy")


def iso_week(d: ColumnOrName) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(F.to_date(_col(d)))


def duration_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hours from start to end, exact to the microsecond; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(3.6e9)


def completed_hours(start: ColumnOrName, end: ColumnOrName, done: ColumnOrName) -> Column:
    """Duration in hours, negatives counted as 0, times ``done`` (null counts as 0).

    Null when either timestamp is null, even if ``done`` is 0.  ``greatest`` is not
    used because it would turn a null duration into 0.
    """
    hours = duration_hours(start, end)
    clamped = F.when(hours < 0, F.lit(0.0)).otherwise(hours)
    return (clamped * F.coalesce(_col(done), F.lit(0))).cast("double")
