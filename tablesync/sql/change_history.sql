WITH seq AS (SELECT extract_id, as_of, row_number() OVER (ORDER BY as_of, extract_id) AS seq FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract)), states AS (SELECT ID, extract_id, seq, as_of, CASE WHEN regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS state, coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS modified FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, e.extract_id, s.seq, s.as_of, e.ConfirmationStatus, e.LastModifiedDate, e.landed_at FROM appointment_extract e JOIN seq s USING (extract_id)) WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID, extract_id ORDER BY coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) DESC NULLS LAST, landed_at DESC, ConfirmationStatus DESC NULLS LAST) = 1), m AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1 OR lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS st FROM states WINDOW w AS (PARTITION BY ID ORDER BY seq)), v AS (SELECT *, sum(st) OVER (PARTITION BY ID ORDER BY seq) AS ver FROM m), g AS (SELECT ID, ver, min(seq) AS f, max(seq) AS l FROM v GROUP BY ID, ver) SELECT g.ID, a.as_of AS valid_from, b.as_of AS valid_to, (SELECT state FROM v WHERE v.ID = g.ID AND v.seq = g.f) AS ConfirmationStatus FROM g JOIN seq a ON a.seq = g.f LEFT JOIN seq b ON b.seq = g.l + 1
