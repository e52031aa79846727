SELECT payment_phone, phone_key
FROM patient_keyed_messages
WHERE NOT training AND phone_key IS NOT NULL
GROUP BY payment_phone, phone_key
QUALIFY count(*) OVER (PARTITION BY phone_key) > 1
