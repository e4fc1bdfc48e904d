SELECT coalesce(ID, '') AS ID, coalesce(ConfirmationStatus, '') AS ConfirmationStatus, coalesce(strftime((CreatedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS CreatedDate, coalesce(strftime((LastModifiedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS LastModifiedDate, coalesce(ServiceLocationName, '') AS ServiceLocationName, coalesce(PatientID, '') AS PatientID, coalesce(PatientFullName, '') AS PatientFullName, coalesce(PatientCaseID, '') AS PatientCaseID, coalesce(PatientCaseName, '') AS PatientCaseName, coalesce(PatientCasePayerScenario, '') AS PatientCasePayerScenario, coalesce(strftime((StartDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS StartDate, coalesce(strftime((EndDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS EndDate, coalesce(AppointmentReason1, '') AS AppointmentReason1, coalesce(Provider, '') AS Provider, coalesce(Service, '') AS Service, coalesce(CAST(Done AS VARCHAR), '') AS Done, coalesce(strftime(StartOnlyDate, '%m/%d/%Y'), '') AS StartOnlyDate, coalesce(WeekDate, '') AS WeekDate, coalesce(MonthDate, '') AS MonthDate, coalesce(CAST(Month AS VARCHAR), '') AS Month, coalesce(CAST(Week AS VARCHAR), '') AS Week, coalesce(CAST(Time AS VARCHAR), '') AS Time, coalesce(CreationWeekDate, '') AS CreationWeekDate, coalesce(CaseNameID, '') AS CaseNameID FROM warehouse_target
