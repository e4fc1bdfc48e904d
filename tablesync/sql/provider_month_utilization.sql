SELECT Provider, MonthDate, count(*) AS appointments, count(*) FILTER (WHERE Done = 1) AS completed, count(*) FILTER (WHERE ConfirmationStatus = 'No-Show') AS no_shows, count(*) FILTER (WHERE ConfirmationStatus = 'Deleted') AS deleted, coalesce(sum(Time), 0.0) AS hours FROM warehouse_target GROUP BY ALL
