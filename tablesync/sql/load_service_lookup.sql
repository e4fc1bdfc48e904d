WITH services AS (SELECT nullif(Reason, '') AS AppointmentReason1, nullif(Service, '') AS Service FROM service_master WHERE nullif(Reason, '') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nullif(Reason, '') ORDER BY _ord DESC) = 1) SELECT * FROM services
