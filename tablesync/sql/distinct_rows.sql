SELECT DISTINCT * FROM appointment_extract
