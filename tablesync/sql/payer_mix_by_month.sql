SELECT MonthDate, PatientCaseName, appointments, appointments / sum(appointments) OVER (PARTITION BY MonthDate) AS share FROM (SELECT MonthDate, PatientCaseName, count(*) AS appointments FROM warehouse_target GROUP BY ALL)
