WITH services AS (SELECT nullif(Reason, '') AS AppointmentReason1, nullif(Service, '') AS Service FROM service_master WHERE nullif(Reason, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(Reason, '') ORDER BY _ord DESC) = 1) SELECT k AS AppointmentReason1, count(*) AS rows FROM (SELECT nullif(CASE WHEN regexp_replace(replace(AppointmentReason1, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(AppointmentReason1, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END, '') AS k FROM appointment_extract) WHERE k IS NOT NULL AND k NOT IN (SELECT AppointmentReason1 FROM services) GROUP BY k
