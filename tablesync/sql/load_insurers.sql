WITH ins AS (SELECT nullif(CaseName, '') AS CaseName, nullif(InsuranceID, '') AS InsuranceID FROM insurers WHERE nullif(CaseName, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(CaseName, '') ORDER BY _ord DESC) = 1) SELECT * FROM ins
