SELECT extract_id, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_matches(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) < coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'))) AS negative_durations FROM appointment_extract GROUP BY extract_id
