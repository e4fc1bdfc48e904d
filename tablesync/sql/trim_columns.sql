SELECT ID, regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ConfirmationStatus, CreatedDate, LastModifiedDate, regexp_replace(ServiceLocationName, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ServiceLocationName, PatientID, PatientFullName, PatientCaseID, regexp_replace(PatientCaseName, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS PatientCaseName, regexp_replace(PatientCasePayerScenario, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS PatientCasePayerScenario, StartDate, EndDate, regexp_replace(AppointmentReason1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS AppointmentReason1, regexp_replace(Provider, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS Provider, extract_id, slice_start, landed_at FROM appointment_extract
