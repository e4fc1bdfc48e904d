"""Column expressions on worked business examples."""

import datetime as dt

from pyspark.sql import functions as F

from tablesync.functions import (
    completed_hours,
    double_text,
    month_label,
    normalize_id,
    normalize_status,
    parse_timestamp,
    title_case,
    trim,
    week_range_label,
)
from tablesync.functions.numbers import coerce_number, whole_number


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_trim_removes_unicode_white_space(spark):
    df = one_col(spark, ["  Check-Out  ", "  Clinic A ", "\tTab\n", " nbsp ", None])
    assert values(df, trim("v")) == ["Check-Out", "Clinic A", "Tab", "nbsp", None]


def test_normalize_status(spark):
    df = one_col(spark, ["check-out", "CHECK-IN", "no-show", " scheduled ", "check - out", "No - Show", None, ""])
    assert values(df, normalize_status("v")) == [
        "Check-Out", "Check-In", "No-Show", "Scheduled", "Check-Out", "No-Show", None, "",
    ]


def test_title_case_not_initcap(spark):
    df = one_col(spark, ["check-out", "o'neil", "3rd", "JOSÉ ñu"])
    assert values(df, title_case("v")) == ["Check-Out", "O'Neil", "3Rd", "José Ñu"]


def test_parse_timestamp_forms(spark):
    df = one_col(
        spark,
        ["3/5/2026", "3/27/2026 10:00:00 AM", "03/15/2026 15:45:00", "2026-02-22T10:00:00", "2026-02-22 10:00",
         "2026-03-01T10:00:00+05:00", "2/30/2026", "13/05/2026", "00/00/0000", "TBD", "", None, "  3/5/2026  "],
    )
    got = values(df, parse_timestamp("v"))
    assert got == [
        dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 27, 10), dt.datetime(2026, 3, 15, 15, 45),
        dt.datetime(2026, 2, 22, 10), dt.datetime(2026, 2, 22, 10), dt.datetime(2026, 3, 1, 10),
        None, None, None, None, None, None, dt.datetime(2026, 3, 5),
    ]


def test_week_range_label_examples(spark):
    days = [dt.date(2026, 3, 13), dt.date(2026, 3, 16), dt.date(2026, 3, 19), dt.date(2026, 3, 30), dt.date(2025, 12, 29), None]
    df = one_col(spark, days, "v date")
    assert values(df, week_range_label("v")) == [
        "03/13-03/19/26", "03/13-03/19/26", "03/13-03/19/26", "03/27-04/02/26", "12/26-01/01/26", None,
    ]


def test_creation_week_label(spark):
    df = one_col(spark, [dt.datetime(2026, 3, 10)], "v timestamp_ntz")
    assert values(df, week_range_label("v")) == ["03/06-03/12/26"]


def test_date_part_and_month_label(spark):
    df = one_col(spark, [dt.datetime(2026, 3, 18, 14, 30)], "v timestamp_ntz")
    assert values(df, F.to_date("v")) == [dt.date(2026, 3, 18)]
    assert values(df, month_label("v")) == ["03/26"]


def test_completed_hours(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 9), 1),
            (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 10, 30), 1),
            (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 10, 30), None),
            (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 10), 2),
            (None, dt.datetime(2026, 1, 1, 10), 0),
        ],
        "s timestamp_ntz, e timestamp_ntz, d int",
    )
    assert values(df, completed_hours("s", "e", "d")) == [0.0, 1.5, 0.0, 2.0, None]


def test_normalize_id(spark):
    df = one_col(spark, ["21369.0", "200", "", None, " 15011.00 ", "-7.00", "007", "12.50", "x", "   "])
    assert values(df, normalize_id("v")) == ["21369", "200", None, None, "15011", "-7", "007", "12.50", "x", ""]


def test_normalize_id_is_idempotent(spark):
    df = one_col(spark, ["21369.0", " 5.000 ", "", None, "a.0"])
    once = values(df, normalize_id("v"))
    twice = values(df.select(normalize_id("v").alias("v")), normalize_id("v"))
    assert once == twice


def test_numbers(spark):
    df = one_col(spark, ["10.0", "1.50", " 2 ", "1e3", "NaN", "yes", "", None, "-3"])
    assert values(df, coerce_number("v")) == [10.0, 1.5, 2.0, 1000.0, None, None, None, None, -3.0]
    assert values(df, whole_number("v")) == [10, None, 2, 1000, None, None, None, None, -3]


def test_double_text_is_positional(spark):
    df = one_col(spark, [1.5, 0.0, 0.25, 1e7, 2.5e-4, 123456789.125, -1e-5, 1.0], "v double")
    assert values(df, double_text("v")) == [
        "1.5", "0.0", "0.25", "10000000.0", "0.00025", "123456789.125", "-0.00001", "1.0",
    ]


def test_converters_apply_types_and_functions_and_name_failures(spark):
    import pytest
    from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

    from tablesync.operators.cleaning import convert_columns

    df = spark.createDataFrame([("10.0", "1.50", "3/5/2026", " a ")], "Done string, Time string, StartDate string, Name string")
    out = convert_columns(
        df, {"Done": IntegerType(), "Time": DoubleType(), "StartDate": TimestampNTZType(), "Name": trim, "Absent": IntegerType()}
    ).first()
    assert (out.Done, out.Time, out.StartDate, out.Name) == (10, 1.5, dt.datetime(2026, 3, 5), "a")
    with pytest.raises(ValueError, match="Name"):
        convert_columns(df, {"Name": lambda c: F.col("no_such_column")})


def test_converters_accept_a_pandas_udf(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    from tablesync.operators.cleaning import convert_columns

    @pandas_udf("string")
    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper()

    df = spark.createDataFrame([("a",), (None,)], "Name string")
    assert [r.Name for r in convert_columns(df, {"Name": shout}).collect()] == ["A", None]
