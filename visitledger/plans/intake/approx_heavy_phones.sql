SELECT kind, phone, count(*) AS messages, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
FROM (
    SELECT 'sender' AS kind, sender_phone_number AS phone FROM raw_messages
    UNION ALL
    SELECT 'patient', patient_phone_number FROM raw_messages
)
WHERE phone IS NOT NULL
GROUP BY kind, phone
QUALIFY messages * 200 >= total
