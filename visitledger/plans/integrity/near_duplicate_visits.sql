SELECT phone_key, name_key, code, service_date, count(*) AS messages, count(DISTINCT payment_phone) AS workers,
       first(message_id ORDER BY report_time, message_id) AS first_message_id
FROM patient_keyed_messages
WHERE NOT training AND phone_key IS NOT NULL AND name_key IS NOT NULL AND code IS NOT NULL
  AND service_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
