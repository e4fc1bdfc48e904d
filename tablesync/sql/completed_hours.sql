SELECT ID, CASE WHEN h IS NULL THEN NULL ELSE (CASE WHEN h < 0 THEN 0.0 ELSE h END) * coalesce(Done, 0) END AS Time FROM (SELECT ID, Done, (epoch_us(EndDate) - epoch_us(StartDate)) / 3.6e9 AS h FROM warehouse_target)
