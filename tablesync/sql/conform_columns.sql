SELECT ID, ConfirmationStatus, CreatedDate, LastModifiedDate, ServiceLocationName, PatientID, PatientFullName, PatientCaseID, PatientCaseName, PatientCasePayerScenario, StartDate, EndDate, AppointmentReason1, Provider, CAST(NULL AS VARCHAR) AS Service, CAST(NULL AS INTEGER) AS Done, CAST(NULL AS DATE) AS StartOnlyDate, CAST(NULL AS VARCHAR) AS WeekDate, CAST(NULL AS VARCHAR) AS MonthDate, CAST(NULL AS INTEGER) AS Month, CAST(NULL AS INTEGER) AS Week, CAST(NULL AS DOUBLE) AS Time, CAST(NULL AS VARCHAR) AS CreationWeekDate, CAST(NULL AS VARCHAR) AS CaseNameID FROM appointment_extract
