SELECT WeekDate, Service, count(*) AS appointments, count(*) FILTER (WHERE Done = 1) AS completed, coalesce(sum(Time), 0.0) AS hours FROM warehouse_target GROUP BY ALL
