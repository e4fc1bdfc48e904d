WITH services AS (SELECT nullif(Reason, '') AS AppointmentReason1, nullif(Service, '') AS Service FROM service_master WHERE nullif(Reason, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(Reason, '') ORDER BY _ord DESC) = 1), r AS (SELECT DISTINCT AppointmentReason1 AS raw_reason FROM appointment_extract), k AS (SELECT raw_reason, CASE WHEN regexp_replace(replace(raw_reason, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(raw_reason, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS reason_key FROM r) SELECT k.raw_reason, k.reason_key, s.Service FROM k LEFT JOIN services s ON k.reason_key = s.AppointmentReason1
