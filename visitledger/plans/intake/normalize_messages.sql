-- DuckDB turns ß into a capital ẞ, where full Unicode upper case has SS.
SELECT md5(coalesce(og_service_date, 'None') || coalesce(patient_name, 'None')
           || coalesce(patient_phone, 'None') || coalesce(code, 'None')) AS message_id, *
FROM (
    SELECT report_date AS report_time, sender_phone_number AS sender_phone, service_date AS og_service_date,
           upper(replace(patient_name, 'ß', 'SS')) AS patient_name, patient_phone_number AS patient_phone,
           upper(replace(service_code, 'ß', 'SS')) AS code
    FROM raw_messages
)
