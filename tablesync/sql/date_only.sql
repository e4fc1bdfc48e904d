SELECT ID, CAST((StartDate AT TIME ZONE 'UTC') AS DATE) AS StartOnlyDate FROM warehouse_target
