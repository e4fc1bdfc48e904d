"""A long fetch of many slices that can be stopped and continued.

Slices are fetched in groups.  A group's rows are written first and then recorded as finished,
both in the fetch's own folder, so whoever continues asks the source only for slices that no
finished group holds.  What a stopped group has written is never read.  The rows are available
once every slice has finished, because a missing slice would look like deleted appointments.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_SLICES = 10  # fetched at the same time
_FINISHED = "slice string, attempt int, folder string"

# Reads the given slices from the source; an exception leaves all of them unfinished.
FetchSlices = Callable[[list[str]], DataFrame]


class SliceFetch:
    """A fetch of ``slices`` into ``folder``.  Each object is one attempt at it."""

    def __init__(self, spark: SparkSession, folder: str, slices: list[str], fetch: FetchSlices):
        self.spark, self.folder, self.slices, self.fetch = spark, folder, slices, fetch
        self.attempt = max((row.attempt for row in self.finished()), default=0) + 1

    def finished(self) -> list:
        """One row for each finished slice, with its attempt and the folder of its rows."""
        try:
            return self.spark.read.schema(_FINISHED).json(f"{self.folder}/finished").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def missing(self) -> list[str]:
        done = {row.slice for row in self.finished()}
        return [s for s in self.slices if s not in done]

    def run(self, group: int = GROUP_SLICES) -> None:
        """Fetch all slices that are still missing."""
        missing = self.missing()
        for start in range(0, len(missing), group):
            self.fetch_group(missing[start : start + group])

    def fetch_group(self, slices: list[str]) -> None:
        folder = f"{self.folder}/rows-{uuid.uuid4().hex}"
        self.fetch(slices).write.parquet(folder)
        record = self.spark.createDataFrame([(s, self.attempt, folder) for s in slices], _FINISHED)
        record.coalesce(1).write.mode("append").json(f"{self.folder}/finished")

    def rows(self) -> DataFrame:
        """All rows, with the ``attempt`` that fetched them; raises while slices are missing."""
        missing = self.missing()
        if missing or not self.slices:
            raise RuntimeError(f"{len(missing)} of {len(self.slices)} slices are not fetched yet")
        attempts = {row.folder: row.attempt for row in self.finished()}
        by_attempt = {n: [f for f, a in attempts.items() if a == n] for n in sorted(set(attempts.values()))}
        parts = [self.spark.read.parquet(*folders).withColumn("attempt", F.lit(n)) for n, folders in by_attempt.items()]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found
