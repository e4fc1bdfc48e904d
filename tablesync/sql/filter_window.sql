WITH run AS (SELECT extract_id, as_of, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS DATE)::TIMESTAMP AS lo, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS DATE)::TIMESTAMP AS hi FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract) ORDER BY as_of DESC, extract_id DESC LIMIT 1) SELECT _ord, ID, st AS StartDate FROM (SELECT _ord, ID, coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS st FROM appointment_ledger), run WHERE st BETWEEN run.lo AND run.hi
