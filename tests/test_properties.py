"""Expressions agree with Python's string and date functions on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.functions import normalize_status, title_case, trim, week_range_label

TEXT = st.text(alphabet="abcXYZéÑò -'3\t ", max_size=12)


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_title_case_matches_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == [w.title() for w in words]


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_trim_matches_python_strip(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(trim("v")).collect()]
    assert got == [w.strip() for w in words]


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_normalize_status_is_idempotent(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    once = df.select(normalize_status("v").alias("v"))
    twice = once.select(normalize_status("v").alias("v"))
    assert once.collect() == twice.collect()


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=60))
def test_week_label_matches_python(spark, days):
    def expected(d):
        first = d - dt.timedelta(days=(d.weekday() - 4) % 7)
        last = first + dt.timedelta(days=6)
        return f"{first:%m/%d}-{last:%m/%d/%y}"

    df = spark.createDataFrame([(d,) for d in days], "v date")
    got = [r[0] for r in df.select(week_range_label("v")).collect()]
    assert got == [expected(d) for d in days]
