"""Small hand-built inputs for unit tests.  All names, ids and dates are made up
for the tests."""

from __future__ import annotations

import datetime as dt

from tablesync.schema import EXPORT_COLUMNS, EXTRACT_SCHEMA, LEDGER_TEXT_SCHEMA, SOURCE_FIELDS
from tablesync.sources.runs import Run

LANDED = dt.datetime(2025, 10, 10, 18, 5)


def extract_df(spark, rows: list[dict], extract_id: int = 1):
    data = []
    for i, r in enumerate(rows):
        data.append(
            tuple(r.get(c) for c in SOURCE_FIELDS)
            + (r.get("extract_id", extract_id), r.get("slice_start", "09/10/2025"), r.get("landed_at", LANDED + dt.timedelta(seconds=i)))
        )
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def ledger_df(spark, rows: list[dict]):
    data = []
    for i, r in enumerate(rows):
        data.append(tuple(r.get(c) for c in EXPORT_COLUMNS) + (r.get("_ord", i + 2),))
    return spark.createDataFrame(data, LEDGER_TEXT_SCHEMA)


def window_run(start=dt.datetime(2025, 9, 10), end=dt.datetime(2025, 12, 10), as_of=dt.datetime(2025, 10, 10, 18)) -> Run:
    return Run(
        extract_id=1,
        as_of=as_of,
        months_back=1,
        months_forward=2,
        slice_days=8,
        status="succeeded",
        window_start=start,
        window_end=end,
    )


def master_df(spark):
    return spark.createDataFrame(
        [
            ("Skin Check", "Dermatology", "Roomed", "0", 2),
            ("Cast Removal", "Orthopedics", "Discharged", "1", 3),
            ("Phone Call", None, "Left Message", None, 4),
            (None, None, "Billed", "1.0", 5),
        ],
        "Reason string, Service string, Status string, Active string, _ord long",
    )


def patients_df(spark):
    return spark.createDataFrame(
        [(4102, "Harbor Mutual", 2), (4103, "Pinecrest Health", 3), (4104, "", 4)], "ID long, PrimaryInsurancePolicyCompanyName string, _ord long"
    )


def insurers_df(spark):
    return spark.createDataFrame(
        [("Harbor Mutual", "3100.0", 2), ("Pinecrest Health", "3200", 3), ("Selfpay", "3900", 4)], "CaseName string, InsuranceID string, _ord long"
    )
