SELECT 'done_domain' AS rule, count(*) FILTER (WHERE Done IS NULL OR Done NOT IN (0, 1)) AS violations FROM warehouse_target UNION ALL SELECT 'month_range', count(*) FILTER (WHERE Month IS NOT NULL AND (Month < 1 OR Month > 12)) FROM warehouse_target UNION ALL SELECT 'time_negative', count(*) FILTER (WHERE Time < 0) FROM warehouse_target UNION ALL SELECT 'weekdate_format', count(*) FILTER (WHERE WeekDate IS NOT NULL AND NOT regexp_full_match(WeekDate, '\d{2}/\d{2}-\d{2}/\d{2}/\d{2}')) FROM warehouse_target UNION ALL SELECT 'month_matches_start', count(*) FILTER (WHERE StartDate IS NOT NULL AND (Month IS NULL OR month((StartDate AT TIME ZONE 'UTC')) <> Month)) FROM warehouse_target
