WITH ins AS (SELECT nullif(CaseName, '') AS CaseName, nullif(InsuranceID, '') AS InsuranceID FROM insurers WHERE nullif(CaseName, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(CaseName, '') ORDER BY _ord DESC) = 1) SELECT k AS PatientCaseName, count(*) AS rows FROM (SELECT nullif(CASE WHEN regexp_replace(replace(PatientCaseName, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(PatientCaseName, '´', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END, '') AS k FROM appointment_extract) WHERE k IS NOT NULL AND k NOT IN (SELECT CaseName FROM ins) GROUP BY k
