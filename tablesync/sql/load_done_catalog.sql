WITH catalog AS (SELECT s AS ConfirmationStatus, done AS Done FROM (SELECT 'Check-Out' AS s, 1 AS done, 0 AS layer, CAST(0 AS BIGINT) AS o UNION ALL SELECT 'Check-out', 1, 0, 0 UNION ALL SELECT nullif(Status, ''), coalesce(CAST(trunc(CASE WHEN regexp_matches(regexp_replace(nullif(Active, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(nullif(Active, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AS INTEGER), 0), 1, _ord FROM service_master WHERE nullif(Status, '') IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY s ORDER BY layer DESC, o DESC) = 1) SELECT * FROM catalog
