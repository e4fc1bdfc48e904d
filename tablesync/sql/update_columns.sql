WITH src AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k, coalesce(ConfirmationStatus, '') AS ConfirmationStatus, coalesce(CAST(Done AS VARCHAR), '') AS Done, coalesce(CAST(Time AS VARCHAR), '') AS Time FROM warehouse_target), led AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k, * FROM appointment_ledger) SELECT led._ord, led.ID, CASE WHEN src.k IS NOT NULL THEN src.ConfirmationStatus ELSE led.ConfirmationStatus END AS ConfirmationStatus, led.CreatedDate, led.LastModifiedDate, led.ServiceLocationName, led.PatientID, led.PatientFullName, led.PatientCaseID, led.PatientCaseName, led.PatientCasePayerScenario, led.StartDate, led.EndDate, led.AppointmentReason1, led.Provider, led.Service, CASE WHEN src.k IS NOT NULL THEN src.Done ELSE led.Done END AS Done, led.StartOnlyDate, led.WeekDate, led.MonthDate, led.Month, led.Week, CASE WHEN src.k IS NOT NULL THEN src.Time ELSE led.Time END AS Time, led.CreationWeekDate, led.CaseNameID FROM led LEFT JOIN src ON led.k = src.k
