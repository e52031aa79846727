SELECT *, count(*) OVER (PARTITION BY message_id) AS copies
FROM normalize_messages
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY report_time, sender_phone, og_service_date, patient_name, patient_phone, code
) = 1
