"""Sending rows in batches to a service, for which a folder stands in; the rows are made up."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tablesync.sinks.batches import in_batches, push_batches


def rows(spark):
    return spark.range(1300).select(F.when(F.col("id") % 13 < 4, "update").otherwise("append").alias("action"), "id").repartition(5)


def test_batches_are_full_and_sent_once(spark, tmp_path):
    folder = str(tmp_path)

    def send(number, batch):
        lines = [json.dumps(row.asDict()) for row in batch]
        if number % 2 and not os.path.exists(f"{folder}/failed-{number}"):
            open(f"{folder}/failed-{number}", "w").close()
            raise ConnectionError("broken off")
        with open(f"{folder}/batch-{number}", "w") as file:
            file.write("\n".join(lines))

    push_batches(in_batches(rows(spark)), send)
    held = {int(name[6:]): [json.loads(line) for line in open(f"{folder}/{name}")] for name in os.listdir(folder) if re.match("batch-", name)}
    assert [(n, len(held[n]), {r["action"] for r in held[n]}) for n in sorted(held)] == [
        (1, 200, {"update"}),
        (2, 200, {"update"}),
        (3, 500, {"append"}),
        (4, 400, {"append"}),
    ]
    assert sorted(r["id"] for batch in held.values() for r in batch) == list(range(1300))


def test_a_service_that_keeps_failing_fails_the_job(spark, tmp_path):
    folder = str(tmp_path)

    def send(number, batch):
        with open(f"{folder}/calls", "a") as file:
            file.write("x")
        raise ConnectionError("down for good")

    with pytest.raises(Exception, match="down for good"):
        push_batches(in_batches(rows(spark).where("id < 5")).where("batch = 1"), send)
    assert len(open(f"{folder}/calls").read()) == 3
