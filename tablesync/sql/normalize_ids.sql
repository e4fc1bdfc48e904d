SELECT ID AS raw_id, CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, PatientID AS raw_patient_id, CASE WHEN PatientID IS NULL OR PatientID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientID, PatientCaseID AS raw_case_id, CASE WHEN PatientCaseID IS NULL OR PatientCaseID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientCaseID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientCaseID FROM appointment_extract
