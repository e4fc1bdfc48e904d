SELECT extract_id, CAST(row_number() OVER (PARTITION BY extract_id ORDER BY s) - 1 AS INTEGER) AS slice_no, CAST(s AS DATE) AS slice_start, CAST(s AS DATE) + slice_days AS slice_end FROM (SELECT extract_id, slice_days, unnest(generate_series(CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) - to_months(months_back) AS TIMESTAMP), CAST(CAST((as_of AT TIME ZONE 'UTC') AS DATE) + to_months(months_forward) AS TIMESTAMP), to_days(slice_days))) AS s FROM extract_runs)
