WITH submitted AS (
    SELECT record.patient_phone, record.patient_name, record.message_id, event_time, 1 AS load_no
    FROM call_events
    WHERE event = 'noConsent'
    UNION ALL
    SELECT original_entry.patient_phone_number, upper(replace(original_entry.patient_name, 'ß', 'SS')), message_id,
           TIMESTAMP '1970-01-01', 2
    FROM legacy_records
    WHERE no_consent
)
SELECT * FROM submitted
QUALIFY row_number() OVER (PARTITION BY patient_phone, patient_name ORDER BY load_no, event_time, message_id) = 1
