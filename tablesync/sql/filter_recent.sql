WITH run AS (SELECT extract_id, as_of, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS DATE)::TIMESTAMP AS lo, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS DATE)::TIMESTAMP AS hi FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract) ORDER BY as_of DESC, extract_id DESC LIMIT 1) SELECT ID, LastModifiedDate FROM warehouse_target, run WHERE (LastModifiedDate AT TIME ZONE 'UTC') BETWEEN CAST(CAST((run.as_of AT TIME ZONE 'UTC') AS DATE) - 10 AS TIMESTAMP) AND CAST(CAST((run.as_of AT TIME ZONE 'UTC') AS DATE) + 1 AS TIMESTAMP)
