SELECT extract_id, slice_start, page, request_id, CAST(coalesce(len(Appointments.AppointmentData), 0) AS INTEGER) AS appointments FROM api_responses QUALIFY row_number() OVER (PARTITION BY extract_id, slice_start, page ORDER BY fetched_at, request_id) = 1
