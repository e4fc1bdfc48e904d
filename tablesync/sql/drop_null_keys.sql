SELECT * FROM appointment_extract WHERE ID IS NOT NULL AND ID <> ''
