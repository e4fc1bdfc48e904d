"""Fetches that are stopped and continued, on made-up slices."""

import pytest
from pyspark.sql import functions as F

from tablesync.config import shared_dir
from tablesync.sources.fetching import SliceFetch


def test_a_stopped_fetch_asks_only_for_missing_slices(spark):
    folder, asked = shared_dir(spark, "test-fetch"), []

    def fetch(slices):
        asked.extend(slices)
        rows = spark.createDataFrame([(s, k) for s in slices for k in range(2)], "slice string, k int")
        return rows.withColumn("k", F.when(F.lit("c" in slices and asked.count("c") == 1), F.raise_error(F.lit("line broke"))).otherwise(F.col("k")))

    with pytest.raises(Exception, match="line broke"):
        SliceFetch(spark, folder, list("abcd"), fetch).run(group=2)
    again = SliceFetch(spark, folder, list("abcd"), fetch)
    assert again.missing() == ["c", "d"]
    with pytest.raises(RuntimeError, match="2 of 4"):
        again.rows()
    again.run(group=2)
    assert asked == list("abcdcd")
    assert sorted(map(tuple, again.rows().collect())) == [(s, k, 1 if s in "ab" else 2) for s in "abcd" for k in range(2)]
