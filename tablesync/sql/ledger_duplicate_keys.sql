SELECT ID, count(*) AS copies, count(DISTINCT ConfirmationStatus) + max(CASE WHEN ConfirmationStatus IS NULL THEN 1 ELSE 0 END) AS statuses, min(_ord) AS first_ord, max(_ord) AS last_ord FROM (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, ConfirmationStatus, _ord FROM appointment_ledger) WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) >= 2
