SELECT patient_id, count(*) AS rows FROM (SELECT CAST(trunc(CASE WHEN regexp_matches(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS patient_id FROM appointment_extract) WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT ID FROM patients WHERE ID IS NOT NULL) GROUP BY patient_id
