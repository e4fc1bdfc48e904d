"""Business values of the appointment sync, kept apart from the operators.

Operators take these as default arguments, so another dataset can pass its own.
"""

from __future__ import annotations

# Columns whose surrounding whitespace is removed, in this order.
TRIM_COLUMNS = [
    "ConfirmationStatus",
    "ServiceLocationName",
    "PatientCaseName",
    "PatientCasePayerScenario",
    "AppointmentReason1",
    "Provider",
    "Service",
    "CaseNameID",
]

# Name-like columns that are title-cased.
TITLE_COLUMNS = [
    "PatientFullName",
    "PatientCaseName",
    "ConfirmationStatus",
    "AppointmentReason1",
    "Provider",
    "Service",
    "PatientCasePayerScenario",
]

# Raw date columns parsed early, in parse order.
DATETIME_COLUMNS = ["StartDate", "EndDate", "CreatedDate", "LastModifiedDate"]

# Built-in status-to-done catalog; the master sheet overrides and extends it.
BUILTIN_DONE = {"Check-Out": 1, "Check-out": 1}

# Business weeks start on Friday (Monday is 0).
WEEK_START_DAY = 4

# Character removed from every text value (acute accent, U+00B4).
STRIP_CHARACTERS = "´"

# Status given to stored rows the extract no longer holds.
DELETED_STATUS = "Deleted"

# Case name given to self-paying patients, the dash that means it, and the payer
# scenario text that implies it (case-sensitive).
SELFPAY_NAME = "Selfpay"
SELFPAY_DASH = "-"
SELFPAY_SCENARIO_MARK = "Self"

# The status counted as a no-show in utilisation reports.
NO_SHOW_STATUS = "No-Show"

# Statuses of appointments that take up no time any more.
FREED_STATUSES = ["Cancelled", "Rescheduled", "Deleted"]

# Columns left out of the warehouse merge fingerprint: a change only to these
# never triggers an update.
FINGERPRINT_EXCLUDED = ["ID", "PatientCaseID", "CaseNameID"]

# Extraction defaults: one month back, two forward, eight-day slices, ten days of
# warehouse recency.
MONTHS_BACK = 1
MONTHS_FORWARD = 2
SLICE_DAYS = 8
RECENT_DAYS = 10

# Run status values.
SUCCEEDED = "succeeded"
FAILED = "failed"

# Statuses of appointments that the patient missed or that were called off.
CALLED_OFF = ["No-Show", "Cancelled", "Rescheduled"]
