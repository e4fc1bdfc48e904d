SELECT extract_id, slice_start, count(*) AS rows FROM appointment_extract WHERE extract_id IN (SELECT extract_id FROM extract_runs WHERE status = 'failed') GROUP BY ALL
