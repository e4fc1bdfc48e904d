WITH seq AS (SELECT extract_id, as_of, row_number() OVER (ORDER BY as_of, extract_id) AS seq FROM extract_runs WHERE status = 'succeeded' AND extract_id IN (SELECT extract_id FROM appointment_extract)), states AS (SELECT ID, extract_id, seq, as_of, CASE WHEN regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS state, coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS modified FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, e.extract_id, s.seq, s.as_of, e.ConfirmationStatus, e.LastModifiedDate, e.landed_at FROM appointment_extract e JOIN seq s USING (extract_id)) WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID, extract_id ORDER BY coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) DESC NULLS LAST, landed_at DESC, ConfirmationStatus DESC NULLS LAST) = 1), pairs AS (SELECT a.seq AS p, b.seq AS n, a.extract_id AS prev_run, b.extract_id AS next_run FROM seq a JOIN seq b ON b.seq = a.seq + 1), s1 AS (SELECT pairs.p, pairs.prev_run, pairs.next_run, states.* FROM pairs JOIN states ON states.seq = pairs.p), s2 AS (SELECT pairs.p, pairs.prev_run, pairs.next_run, states.* FROM pairs JOIN states ON states.seq = pairs.n), x AS (SELECT coalesce(s1.prev_run, s2.prev_run) AS prev_run, coalesce(s1.next_run, s2.next_run) AS next_run, coalesce(s1.ID, s2.ID) AS ID, CASE WHEN s1.ID IS NULL THEN 'new' WHEN s2.ID IS NULL THEN 'gone' WHEN s1.state IS DISTINCT FROM s2.state OR s1.modified IS DISTINCT FROM s2.modified THEN 'changed' END AS kind FROM s1 FULL JOIN s2 ON s1.p = s2.p AND s1.ID = s2.ID) SELECT * FROM x WHERE kind IS NOT NULL
