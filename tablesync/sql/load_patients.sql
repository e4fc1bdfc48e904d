WITH pat AS (SELECT ID, nullif(PrimaryInsurancePolicyCompanyName, '') AS PrimaryInsurancePolicyCompanyName FROM patients WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _ord DESC) = 1) SELECT * FROM pat
