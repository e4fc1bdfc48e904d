"""Column names and types of the canonical appointment record and its inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

KEY = "ID"

# The 14 fields every extract row carries, in source order.
SOURCE_FIELDS = [
    "ID",
    "ConfirmationStatus",
    "CreatedDate",
    "LastModifiedDate",
    "ServiceLocationName",
    "PatientID",
    "PatientFullName",
    "PatientCaseID",
    "PatientCaseName",
    "PatientCasePayerScenario",
    "StartDate",
    "EndDate",
    "AppointmentReason1",
    "Provider",
]

# The ten columns the job derives or looks up, after the source fields.
DERIVED_FIELDS = [
    "Service",
    "Done",
    "StartOnlyDate",
    "WeekDate",
    "MonthDate",
    "Month",
    "Week",
    "Time",
    "CreationWeekDate",
    "CaseNameID",
]

# The 24 export columns, in their fixed order.
EXPORT_COLUMNS = SOURCE_FIELDS + DERIVED_FIELDS
NON_KEY_COLUMNS = [c for c in EXPORT_COLUMNS if c != KEY]

TIMESTAMP_COLUMNS = ["CreatedDate", "LastModifiedDate", "StartDate", "EndDate"]
ID_COLUMNS = ["ID", "PatientID", "PatientCaseID", "CaseNameID"]
INT_COLUMNS = ["Done", "Month", "Week"]

_TYPED = {
    "CreatedDate": TimestampNTZType(),
    "LastModifiedDate": TimestampNTZType(),
    "StartDate": TimestampNTZType(),
    "EndDate": TimestampNTZType(),
    "StartOnlyDate": DateType(),
    "Done": IntegerType(),
    "Month": IntegerType(),
    "Week": IntegerType(),
    "Time": DoubleType(),
}

TEXT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in _TYPED]


def export_type(column: str) -> DataType:
    """Spark type of an export column in typed (processed) form."""
    return _TYPED.get(column, StringType())


EXPORT_SCHEMA = StructType([StructField(c, export_type(c)) for c in EXPORT_COLUMNS])
LEDGER_TEXT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in EXPORT_COLUMNS] + [StructField("_ord", LongType())]
)
WAREHOUSE_SCHEMA = StructType(
    [
        StructField(c, TimestampType() if isinstance(export_type(c), TimestampNTZType) else export_type(c))
        for c in EXPORT_COLUMNS
    ]
)

EXTRACT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SOURCE_FIELDS]
    + [
        StructField("extract_id", LongType()),
        StructField("slice_start", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

RUNS_SCHEMA = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("as_of", TimestampType()),
        StructField("months_back", IntegerType()),
        StructField("months_forward", IntegerType()),
        StructField("slice_days", IntegerType()),
        StructField("status", StringType()),
        StructField("finished_at", TimestampType()),
    ]
)

# The API names the provider field differently from the extract.
API_FIELD_NAMES = [("ResourceName1" if c == "Provider" else c) for c in SOURCE_FIELDS]
API_ELEMENT_SCHEMA = StructType([StructField(c, StringType()) for c in API_FIELD_NAMES])
API_RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("extract_id", LongType()),
        StructField("slice_start", StringType()),
        StructField("page", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField(
            "Appointments",
            StructType([StructField("AppointmentData", ArrayType(API_ELEMENT_SCHEMA))]),
        ),
    ]
)

PATIENTS_SCHEMA = StructType(
    [
        StructField("ID", LongType()),
        StructField("PrimaryInsurancePolicyCompanyName", StringType()),
        StructField("_ord", LongType()),
    ]
)
MASTER_SCHEMA = StructType(
    [
        StructField("Reason", StringType()),
        StructField("Service", StringType()),
        StructField("Status", StringType()),
        StructField("Active", StringType()),
        StructField("_ord", LongType()),
    ]
)
INSURERS_SCHEMA = StructType(
    [
        StructField("CaseName", StringType()),
        StructField("InsuranceID", StringType()),
        StructField("_ord", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "appointment_extract": EXTRACT_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "extract_runs": RUNS_SCHEMA,
    "appointment_ledger": LEDGER_TEXT_SCHEMA,
    "warehouse_target": WAREHOUSE_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "service_master": MASTER_SCHEMA,
    "insurers": INSURERS_SCHEMA,
}

# Columns whose change makes the warehouse merge update a row: all but the key,
# PatientCaseID and CaseNameID, in table order.
MERGE_FINGERPRINT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in ("ID", "PatientCaseID", "CaseNameID")]
