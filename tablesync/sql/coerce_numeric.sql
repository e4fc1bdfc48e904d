SELECT _ord, CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Done_num, CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Month_num, CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Week_num, CASE WHEN regexp_matches(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Time_num FROM appointment_ledger
