SELECT ID, CAST(weekofyear((StartDate AT TIME ZONE 'UTC')) AS INTEGER) AS Week FROM warehouse_target
