SELECT ID, _ord, ConfirmationStatus, StartDate FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, _ord, ConfirmationStatus, StartDate FROM appointment_ledger) WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _ord DESC) = 1
