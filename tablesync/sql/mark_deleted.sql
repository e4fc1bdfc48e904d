WITH run AS (SELECT extract_id, as_of, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS DATE)::TIMESTAMP AS lo, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS DATE)::TIMESTAMP AS hi FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract) ORDER BY as_of DESC, extract_id DESC LIMIT 1), lk AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS st FROM appointment_ledger), ek AS (SELECT DISTINCT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID FROM appointment_extract WHERE extract_id = (SELECT extract_id FROM run)), del AS (SELECT DISTINCT lk.ID FROM lk, run WHERE lk.st BETWEEN run.lo AND run.hi AND lk.ID IS NOT NULL AND lk.ID NOT IN (SELECT ID FROM ek WHERE ID IS NOT NULL)), sc AS (SELECT * FROM (SELECT _ord, CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, nullif(ConfirmationStatus, '') AS ConfirmationStatus, coalesce(CASE WHEN regexp_matches(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS CreatedDate, coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS LastModifiedDate, nullif(ServiceLocationName, '') AS ServiceLocationName, CASE WHEN PatientID IS NULL OR PatientID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientID, nullif(PatientFullName, '') AS PatientFullName, CASE WHEN PatientCaseID IS NULL OR PatientCaseID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientCaseID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientCaseID, nullif(PatientCaseName, '') AS PatientCaseName, nullif(PatientCasePayerScenario, '') AS PatientCasePayerScenario, coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS StartDate, coalesce(CASE WHEN regexp_matches(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS EndDate, nullif(AppointmentReason1, '') AS AppointmentReason1, nullif(Provider, '') AS Provider, nullif(Service, '') AS Service, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Done, CAST(try_strptime(regexp_replace(StartOnlyDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) AS StartOnlyDate, nullif(WeekDate, '') AS WeekDate, nullif(MonthDate, '') AS MonthDate, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Month, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Week, CASE WHEN regexp_matches(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Time, nullif(CreationWeekDate, '') AS CreationWeekDate, CASE WHEN CaseNameID IS NULL OR CaseNameID = '' THEN NULL ELSE regexp_replace(regexp_replace(CaseNameID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS CaseNameID FROM appointment_ledger) WHERE ID IS NOT NULL), m AS (SELECT _ord, ID, CASE WHEN ID IN (SELECT ID FROM del) THEN 'Deleted' ELSE ConfirmationStatus END AS ConfirmationStatus, Done, Time FROM sc) SELECT _ord, ID, ConfirmationStatus, CASE WHEN ConfirmationStatus = 'Deleted' THEN 0 ELSE Done END AS Done, CASE WHEN ConfirmationStatus = 'Deleted' THEN 0.0 ELSE Time END AS Time FROM m
