SELECT ID, strftime((StartDate AT TIME ZONE 'UTC'), '%m/%y') AS MonthDate FROM warehouse_target
