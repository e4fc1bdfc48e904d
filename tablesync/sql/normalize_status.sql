SELECT ConfirmationStatus AS raw_status, CASE WHEN regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(ConfirmationStatus, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]*-[\s\p{Z}]*', '-', 'g'), '\p{L}+|\P{L}+'), lambda s: upper(s[1]) || lower(s[2:])), '') END AS ConfirmationStatus FROM appointment_extract
