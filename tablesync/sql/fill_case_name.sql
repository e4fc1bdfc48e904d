WITH pat AS (SELECT ID, nullif(PrimaryInsurancePolicyCompanyName, '') AS PrimaryInsurancePolicyCompanyName FROM patients WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _ord DESC) = 1), t AS (SELECT DISTINCT PatientID, PatientCaseName, PatientCasePayerScenario FROM appointment_extract), n AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS num FROM t), j AS (SELECT n.*, p.PrimaryInsurancePolicyCompanyName AS insurer FROM n LEFT JOIN pat p ON n.num = floor(n.num) AND p.ID = CAST(n.num AS BIGINT)), f AS (SELECT *, CASE WHEN PatientCaseName IS NULL OR PatientCaseName = '' THEN insurer ELSE PatientCaseName END AS filled FROM j) SELECT PatientID, PatientCaseName AS raw_case_name, PatientCasePayerScenario, CASE WHEN coalesce(contains(PatientCasePayerScenario, 'Self'), false) THEN 'Selfpay' WHEN filled = '-' THEN 'Selfpay' ELSE filled END AS PatientCaseName FROM f
