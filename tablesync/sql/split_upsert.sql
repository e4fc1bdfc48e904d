WITH s AS (SELECT ID, CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k FROM warehouse_target), st AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k, min(_ord) AS o FROM appointment_ledger WHERE CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END IS NOT NULL GROUP BY 1) SELECT s.ID, CASE WHEN st.o IS NULL THEN 'append' ELSE 'update' END AS action, st.o AS target_ord FROM s LEFT JOIN st ON s.k = st.k
