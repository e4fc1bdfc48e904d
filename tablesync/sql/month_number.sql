SELECT ID, CAST(month((StartDate AT TIME ZONE 'UTC')) AS INTEGER) AS Month FROM warehouse_target
