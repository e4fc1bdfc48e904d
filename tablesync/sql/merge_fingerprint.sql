SELECT ID, md5(coalesce(ConfirmationStatus, '') || coalesce(CAST((CreatedDate AT TIME ZONE 'UTC') AS VARCHAR), '') || coalesce(CAST((LastModifiedDate AT TIME ZONE 'UTC') AS VARCHAR), '') || coalesce(ServiceLocationName, '') || coalesce(PatientID, '') || coalesce(PatientFullName, '') || coalesce(PatientCaseName, '') || coalesce(PatientCasePayerScenario, '') || coalesce(CAST((StartDate AT TIME ZONE 'UTC') AS VARCHAR), '') || coalesce(CAST((EndDate AT TIME ZONE 'UTC') AS VARCHAR), '') || coalesce(AppointmentReason1, '') || coalesce(Provider, '') || coalesce(Service, '') || coalesce(CAST(Done AS VARCHAR), '') || coalesce(CAST(StartOnlyDate AS VARCHAR), '') || coalesce(WeekDate, '') || coalesce(MonthDate, '') || coalesce(CAST(Month AS VARCHAR), '') || coalesce(CAST(Week AS VARCHAR), '') || coalesce(CAST(Time AS VARCHAR), '') || coalesce(CreationWeekDate, '')) AS fingerprint FROM warehouse_target
