WITH ins AS (SELECT nullif(CaseName, '') AS CaseName, nullif(InsuranceID, '') AS InsuranceID FROM insurers WHERE nullif(CaseName, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(CaseName, '') ORDER BY _ord DESC) = 1), n AS (SELECT DISTINCT PatientCaseName FROM appointment_extract) SELECT n.PatientCaseName, CASE WHEN i.InsuranceID IS NULL OR i.InsuranceID = '' THEN NULL ELSE regexp_replace(regexp_replace(i.InsuranceID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS CaseNameID FROM n LEFT JOIN ins i ON n.PatientCaseName = i.CaseName
