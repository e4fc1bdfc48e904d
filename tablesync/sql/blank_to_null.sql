SELECT _ord, nullif(ID, '') AS ID, nullif(ConfirmationStatus, '') AS ConfirmationStatus, nullif(CreatedDate, '') AS CreatedDate, nullif(LastModifiedDate, '') AS LastModifiedDate, nullif(ServiceLocationName, '') AS ServiceLocationName, nullif(PatientID, '') AS PatientID, nullif(PatientFullName, '') AS PatientFullName, nullif(PatientCaseID, '') AS PatientCaseID, nullif(PatientCaseName, '') AS PatientCaseName, nullif(PatientCasePayerScenario, '') AS PatientCasePayerScenario, nullif(StartDate, '') AS StartDate, nullif(EndDate, '') AS EndDate, nullif(AppointmentReason1, '') AS AppointmentReason1, nullif(Provider, '') AS Provider, nullif(Service, '') AS Service, nullif(Done, '') AS Done, nullif(StartOnlyDate, '') AS StartOnlyDate, nullif(WeekDate, '') AS WeekDate, nullif(MonthDate, '') AS MonthDate, nullif(Month, '') AS Month, nullif(Week, '') AS Week, nullif(Time, '') AS Time, nullif(CreationWeekDate, '') AS CreationWeekDate, nullif(CaseNameID, '') AS CaseNameID FROM appointment_ledger
