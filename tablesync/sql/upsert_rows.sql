WITH src AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k, coalesce(ID, '') AS ID, coalesce(ConfirmationStatus, '') AS ConfirmationStatus, coalesce(strftime((CreatedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS CreatedDate, coalesce(strftime((LastModifiedDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS LastModifiedDate, coalesce(ServiceLocationName, '') AS ServiceLocationName, coalesce(PatientID, '') AS PatientID, coalesce(PatientFullName, '') AS PatientFullName, coalesce(PatientCaseID, '') AS PatientCaseID, coalesce(PatientCaseName, '') AS PatientCaseName, coalesce(PatientCasePayerScenario, '') AS PatientCasePayerScenario, coalesce(strftime((StartDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS StartDate, coalesce(strftime((EndDate AT TIME ZONE 'UTC'), '%m/%d/%Y %H:%M:%S'), '') AS EndDate, coalesce(AppointmentReason1, '') AS AppointmentReason1, coalesce(Provider, '') AS Provider, coalesce(Service, '') AS Service, coalesce(CAST(Done AS VARCHAR), '') AS Done, coalesce(strftime(StartOnlyDate, '%m/%d/%Y'), '') AS StartOnlyDate, coalesce(WeekDate, '') AS WeekDate, coalesce(MonthDate, '') AS MonthDate, coalesce(CAST(Month AS VARCHAR), '') AS Month, coalesce(CAST(Week AS VARCHAR), '') AS Week, coalesce(CAST(Time AS VARCHAR), '') AS Time, coalesce(CreationWeekDate, '') AS CreationWeekDate, coalesce(CaseNameID, '') AS CaseNameID FROM warehouse_target), led AS (SELECT CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS k, * FROM appointment_ledger), firsts AS (SELECT k, min(_ord) AS o FROM led WHERE k IS NOT NULL GROUP BY k) SELECT _ord, ID, ConfirmationStatus, CreatedDate, LastModifiedDate, ServiceLocationName, PatientID, PatientFullName, PatientCaseID, PatientCaseName, PatientCasePayerScenario, StartDate, EndDate, AppointmentReason1, Provider, Service, Done, StartOnlyDate, WeekDate, MonthDate, Month, Week, Time, CreationWeekDate, CaseNameID FROM led WHERE k IS NULL OR k NOT IN (SELECT k FROM src WHERE k IS NOT NULL) UNION ALL SELECT f.o AS _ord, src.ID, src.ConfirmationStatus, src.CreatedDate, src.LastModifiedDate, src.ServiceLocationName, src.PatientID, src.PatientFullName, src.PatientCaseID, src.PatientCaseName, src.PatientCasePayerScenario, src.StartDate, src.EndDate, src.AppointmentReason1, src.Provider, src.Service, src.Done, src.StartOnlyDate, src.WeekDate, src.MonthDate, src.Month, src.Week, src.Time, src.CreationWeekDate, src.CaseNameID FROM src LEFT JOIN firsts f ON src.k = f.k
