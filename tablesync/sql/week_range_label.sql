SELECT ID, strftime(CAST((StartDate AT TIME ZONE 'UTC') AS DATE) - CAST((isodow(CAST((StartDate AT TIME ZONE 'UTC') AS DATE)) + 2) % 7 AS INTEGER), '%m/%d') || '-' || strftime(CAST((StartDate AT TIME ZONE 'UTC') AS DATE) - CAST((isodow(CAST((StartDate AT TIME ZONE 'UTC') AS DATE)) + 2) % 7 AS INTEGER) + 6, '%m/%d/%y') AS WeekDate, strftime(CAST((CreatedDate AT TIME ZONE 'UTC') AS DATE) - CAST((isodow(CAST((CreatedDate AT TIME ZONE 'UTC') AS DATE)) + 2) % 7 AS INTEGER), '%m/%d') || '-' || strftime(CAST((CreatedDate AT TIME ZONE 'UTC') AS DATE) - CAST((isodow(CAST((CreatedDate AT TIME ZONE 'UTC') AS DATE)) + 2) % 7 AS INTEGER) + 6, '%m/%d/%y') AS CreationWeekDate FROM warehouse_target
