WITH sc AS (SELECT * FROM (SELECT _ord, CASE WHEN ID IS NULL OR ID = '' THEN NULL ELSE regexp_replace(regexp_replace(ID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS ID, nullif(ConfirmationStatus, '') AS ConfirmationStatus, coalesce(CASE WHEN regexp_matches(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(CreatedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS CreatedDate, coalesce(CASE WHEN regexp_matches(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(LastModifiedDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS LastModifiedDate, nullif(ServiceLocationName, '') AS ServiceLocationName, CASE WHEN PatientID IS NULL OR PatientID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientID, nullif(PatientFullName, '') AS PatientFullName, CASE WHEN PatientCaseID IS NULL OR PatientCaseID = '' THEN NULL ELSE regexp_replace(regexp_replace(PatientCaseID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS PatientCaseID, nullif(PatientCaseName, '') AS PatientCaseName, nullif(PatientCasePayerScenario, '') AS PatientCasePayerScenario, coalesce(CASE WHEN regexp_matches(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(StartDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS StartDate, coalesce(CASE WHEN regexp_matches(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\d{4}-\d{1,2}-\d{1,2}([T ]|$)') THEN try_cast(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS TIMESTAMP) END, try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %I:%M:%S %p'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace(EndDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y')) AS EndDate, nullif(AppointmentReason1, '') AS AppointmentReason1, nullif(Provider, '') AS Provider, nullif(Service, '') AS Service, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Done, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Done, CAST(try_strptime(regexp_replace(StartOnlyDate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y') AS DATE) AS StartOnlyDate, nullif(WeekDate, '') AS WeekDate, nullif(MonthDate, '') AS MonthDate, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Month, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Month, CASE WHEN CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_matches(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Week, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS Week, CASE WHEN regexp_matches(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(Time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Time, nullif(CreationWeekDate, '') AS CreationWeekDate, CASE WHEN CaseNameID IS NULL OR CaseNameID = '' THEN NULL ELSE regexp_replace(regexp_replace(CaseNameID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^(-?\d+)\.0+$', '\1') END AS CaseNameID FROM appointment_ledger) WHERE ID IS NOT NULL), s AS (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY ID ORDER BY LastModifiedDate DESC NULLS LAST, StartDate DESC NULLS LAST, _ord DESC) = 1), t AS (SELECT ID, ConfirmationStatus, (CreatedDate AT TIME ZONE 'UTC') AS CreatedDate, (LastModifiedDate AT TIME ZONE 'UTC') AS LastModifiedDate, ServiceLocationName, PatientID, PatientFullName, PatientCaseID, PatientCaseName, PatientCasePayerScenario, (StartDate AT TIME ZONE 'UTC') AS StartDate, (EndDate AT TIME ZONE 'UTC') AS EndDate, AppointmentReason1, Provider, Service, Done, StartOnlyDate, WeekDate, MonthDate, Month, Week, Time, CreationWeekDate, CaseNameID FROM warehouse_target) SELECT coalesce(s.ID, t.ID) AS ID, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.ConfirmationStatus ELSE t.ConfirmationStatus END AS ConfirmationStatus, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.CreatedDate ELSE t.CreatedDate END AS CreatedDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.LastModifiedDate ELSE t.LastModifiedDate END AS LastModifiedDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.ServiceLocationName ELSE t.ServiceLocationName END AS ServiceLocationName, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.PatientID ELSE t.PatientID END AS PatientID, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.PatientFullName ELSE t.PatientFullName END AS PatientFullName, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.PatientCaseID ELSE t.PatientCaseID END AS PatientCaseID, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.PatientCaseName ELSE t.PatientCaseName END AS PatientCaseName, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.PatientCasePayerScenario ELSE t.PatientCasePayerScenario END AS PatientCasePayerScenario, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.StartDate ELSE t.StartDate END AS StartDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.EndDate ELSE t.EndDate END AS EndDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.AppointmentReason1 ELSE t.AppointmentReason1 END AS AppointmentReason1, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Provider ELSE t.Provider END AS Provider, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Service ELSE t.Service END AS Service, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Done ELSE t.Done END AS Done, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.StartOnlyDate ELSE t.StartOnlyDate END AS StartOnlyDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.WeekDate ELSE t.WeekDate END AS WeekDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.MonthDate ELSE t.MonthDate END AS MonthDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Month ELSE t.Month END AS Month, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Week ELSE t.Week END AS Week, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.Time ELSE t.Time END AS Time, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.CreationWeekDate ELSE t.CreationWeekDate END AS CreationWeekDate, CASE WHEN s.ID IS NOT NULL AND (t.ID IS NULL OR NOT (coalesce(s.ConfirmationStatus, '') = coalesce(t.ConfirmationStatus, '') AND s.CreatedDate IS NOT DISTINCT FROM t.CreatedDate AND s.LastModifiedDate IS NOT DISTINCT FROM t.LastModifiedDate AND coalesce(s.ServiceLocationName, '') = coalesce(t.ServiceLocationName, '') AND coalesce(s.PatientID, '') = coalesce(t.PatientID, '') AND coalesce(s.PatientFullName, '') = coalesce(t.PatientFullName, '') AND coalesce(s.PatientCaseName, '') = coalesce(t.PatientCaseName, '') AND coalesce(s.PatientCasePayerScenario, '') = coalesce(t.PatientCasePayerScenario, '') AND s.StartDate IS NOT DISTINCT FROM t.StartDate AND s.EndDate IS NOT DISTINCT FROM t.EndDate AND coalesce(s.AppointmentReason1, '') = coalesce(t.AppointmentReason1, '') AND coalesce(s.Provider, '') = coalesce(t.Provider, '') AND coalesce(s.Service, '') = coalesce(t.Service, '') AND s.Done IS NOT DISTINCT FROM t.Done AND s.StartOnlyDate IS NOT DISTINCT FROM t.StartOnlyDate AND coalesce(s.WeekDate, '') = coalesce(t.WeekDate, '') AND coalesce(s.MonthDate, '') = coalesce(t.MonthDate, '') AND s.Month IS NOT DISTINCT FROM t.Month AND s.Week IS NOT DISTINCT FROM t.Week AND s.Time IS NOT DISTINCT FROM t.Time AND coalesce(s.CreationWeekDate, '') = coalesce(t.CreationWeekDate, ''))) THEN s.CaseNameID ELSE t.CaseNameID END AS CaseNameID FROM s FULL JOIN t ON s.ID = t.ID
