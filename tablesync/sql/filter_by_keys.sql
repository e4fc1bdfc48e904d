WITH run AS (SELECT extract_id, as_of, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS DATE)::TIMESTAMP AS lo, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS DATE)::TIMESTAMP AS hi FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract) ORDER BY as_of DESC, extract_id DESC LIMIT 1), lk AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS st FROM appointment_ledger), ek AS (SELECT DISTINCT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID FROM appointment_extract WHERE extract_id = (SELECT extract_id FROM run)), del AS (SELECT DISTINCT lk.ID FROM lk, run WHERE lk.st BETWEEN run.lo AND run.hi AND lk.ID IS NOT NULL AND lk.ID NOT IN (SELECT ID FROM ek WHERE ID IS NOT NULL)), keys AS (SELECT ID FROM ek WHERE ID IS NOT NULL UNION SELECT ID FROM del) SELECT _ord, ID, ConfirmationStatus FROM (SELECT _ord, CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, ConfirmationStatus FROM appointment_ledger) WHERE ID IN (SELECT ID FROM keys)
