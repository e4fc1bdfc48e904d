SELECT replace(ID, '´', '') AS ID, replace(ConfirmationStatus, '´', '') AS ConfirmationStatus, replace(CreatedDate, '´', '') AS CreatedDate, replace(LastModifiedDate, '´', '') AS LastModifiedDate, replace(ServiceLocationName, '´', '') AS ServiceLocationName, replace(PatientID, '´', '') AS PatientID, replace(PatientFullName, '´', '') AS PatientFullName, replace(PatientCaseID, '´', '') AS PatientCaseID, replace(PatientCaseName, '´', '') AS PatientCaseName, replace(PatientCasePayerScenario, '´', '') AS PatientCasePayerScenario, replace(StartDate, '´', '') AS StartDate, replace(EndDate, '´', '') AS EndDate, replace(AppointmentReason1, '´', '') AS AppointmentReason1, replace(Provider, '´', '') AS Provider, extract_id, slice_start, landed_at FROM appointment_extract
