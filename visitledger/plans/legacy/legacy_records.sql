-- The legacy documents that have a submission, with its id.
SELECT *,
       md5(coalesce(original_entry.service_date, 'None')
           || coalesce(upper(replace(original_entry.patient_name, 'ß', 'SS')), 'None')
           || coalesce(original_entry.patient_phone_number, 'None')
           || coalesce(upper(replace(original_entry.service_code, 'ß', 'SS')), 'None')) AS message_id
FROM legacy_messages
WHERE original_entry IS NOT NULL
