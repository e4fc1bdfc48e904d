"""Run one job from the command line and write its result as Parquet.

    python -m tablesync JOB TABLES_DIR OUTPUT_DIR

JOB is a job name from ``tablesync.jobs`` (for example ``detect_delta``,
``sync_run`` or ``weekly_service_hours``).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tablesync import jobs


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    name, tables_dir, output = argv
    spark = SparkSession.builder.appName(f"tablesync {name}").getOrCreate()
    jobs.job(name)(spark, tables_dir).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
