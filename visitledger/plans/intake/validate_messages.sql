SELECT m.*,
       concat_ws(',',
           if(report_time IS NULL, 'no_time', NULL),
           if(regexp_full_match(coalesce(sender_phone, ''), ' *'), 'no_sender', NULL),
           if(regexp_full_match(coalesce(m.og_service_date, ''), ' *'), 'no_date', NULL),
           if(regexp_full_match(coalesce(patient_name, ''), ' *'), 'no_name', NULL),
           if(regexp_full_match(coalesce(code, ''), ' *'), 'no_code', NULL),
           if(NOT regexp_full_match(m.og_service_date, ' *') AND typed_date IS NULL, 'bad_date', NULL)
       ) AS problems
FROM normalize_messages m
LEFT JOIN typed_dates USING (og_service_date)
WHERE problems <> ''
