SELECT ID, CASE WHEN ConfirmationStatus IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(ConfirmationStatus, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS ConfirmationStatus, CreatedDate, LastModifiedDate, ServiceLocationName, PatientID, CASE WHEN PatientFullName IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(PatientFullName, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS PatientFullName, PatientCaseID, CASE WHEN PatientCaseName IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(PatientCaseName, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS PatientCaseName, CASE WHEN PatientCasePayerScenario IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(PatientCasePayerScenario, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS PatientCasePayerScenario, StartDate, EndDate, CASE WHEN AppointmentReason1 IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(AppointmentReason1, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS AppointmentReason1, CASE WHEN Provider IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(Provider, '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS Provider, extract_id, slice_start, landed_at FROM appointment_extract
