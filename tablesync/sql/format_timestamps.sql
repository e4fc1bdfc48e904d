SELECT ID, strftime((CreatedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S') AS CreatedDate, strftime((LastModifiedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S') AS LastModifiedDate, strftime((StartDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S') AS StartDate, strftime((EndDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S') AS EndDate, strftime(StartOnlyDate, '%m/%d/%Y') AS StartOnlyDate FROM warehouse_target
