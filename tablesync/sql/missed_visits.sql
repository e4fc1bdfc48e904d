WITH w AS (SELECT ID, regexp_replace(trim(PatientID), '^(-?\d+)\.0+$', '\1') AS PatientID, ConfirmationStatus, StartDate FROM warehouse_target WHERE PatientID <> '' AND StartDate IS NOT NULL), v AS (SELECT * FROM w WHERE ConfirmationStatus IS NULL OR ConfirmationStatus NOT IN ('Cancelled', 'Rescheduled', 'No-Show', 'Deleted')), n AS (SELECT m.ID, min(row(v.StartDate, v.ID)) AS nxt FROM w m JOIN v ON v.PatientID = m.PatientID AND v.StartDate > m.StartDate WHERE m.ConfirmationStatus IN ('No-Show', 'Cancelled', 'Rescheduled') GROUP BY m.ID) SELECT m.ID, m.PatientID, m.ConfirmationStatus, m.StartDate, nxt[2] AS next_ID, nxt[1] AS next_start, CAST(date_diff('day', m.StartDate::DATE, nxt[1]::DATE) AS INTEGER) AS days_until FROM w m LEFT JOIN n USING (ID) WHERE m.ConfirmationStatus IN ('No-Show', 'Cancelled', 'Rescheduled') AND m.PatientID <> ''
