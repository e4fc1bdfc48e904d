SELECT request_id, extract_id, a.ID AS ID, a.ConfirmationStatus AS ConfirmationStatus, a.CreatedDate AS CreatedDate, a.LastModifiedDate AS LastModifiedDate, a.ServiceLocationName AS ServiceLocationName, a.PatientID AS PatientID, a.PatientFullName AS PatientFullName, a.PatientCaseID AS PatientCaseID, a.PatientCaseName AS PatientCaseName, a.PatientCasePayerScenario AS PatientCasePayerScenario, a.StartDate AS StartDate, a.EndDate AS EndDate, a.AppointmentReason1 AS AppointmentReason1, a.ResourceName1 AS Provider FROM (SELECT request_id, extract_id, unnest(Appointments.AppointmentData) AS a FROM api_responses)
