WITH run AS (SELECT extract_id, as_of, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS DATE)::TIMESTAMP AS lo, CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS DATE)::TIMESTAMP AS hi FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract) ORDER BY as_of DESC, extract_id DESC LIMIT 1), e AS (SELECT * FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, ConfirmationStatus, PatientCaseName, ServiceLocationName, LastModifiedDate, landed_at FROM appointment_extract WHERE extract_id = (SELECT extract_id FROM run)) WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) DESC NULLS LAST, landed_at DESC, ConfirmationStatus DESC NULLS LAST) = 1), lall AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, _ord, ConfirmationStatus, PatientCaseName, ServiceLocationName, coalesce(coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) BETWEEN (SELECT lo FROM run) AND (SELECT hi FROM run), false) AS inw FROM appointment_ledger), lw AS (SELECT ID, bool_or(inw) AS inw FROM lall WHERE ID IS NOT NULL GROUP BY ID), l AS (SELECT a.*, lw.inw AS anyw FROM lall a JOIN lw USING (ID) WHERE a.ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY a.ID ORDER BY _ord DESC) = 1) SELECT coalesce(e.ID, l.ID) AS ID, e.ID IS NOT NULL AS in_extract, l.ID IS NOT NULL AS in_ledger, coalesce(nullif(e.ConfirmationStatus, ''), nullif(l.ConfirmationStatus, '')) AS ConfirmationStatus, coalesce(nullif(e.PatientCaseName, ''), nullif(l.PatientCaseName, '')) AS PatientCaseName, coalesce(nullif(e.ServiceLocationName, ''), nullif(l.ServiceLocationName, '')) AS ServiceLocationName FROM e FULL JOIN l ON e.ID = l.ID WHERE e.ID IS NOT NULL OR l.anyw
