WITH l AS (SELECT * FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, ConfirmationStatus, _ord FROM appointment_ledger) WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _ord DESC) = 1) SELECT coalesce(l.ID, w.ID) AS ID, CASE WHEN w.ID IS NULL THEN 'ledger_only' WHEN l.ID IS NULL THEN 'warehouse_only' ELSE 'status_differs' END AS kind, l.ConfirmationStatus AS ledger_status, w.ConfirmationStatus AS warehouse_status FROM l FULL JOIN warehouse_target w ON l.ID = w.ID WHERE l.ID IS NULL OR w.ID IS NULL OR coalesce(l.ConfirmationStatus, '') <> coalesce(w.ConfirmationStatus, '')
