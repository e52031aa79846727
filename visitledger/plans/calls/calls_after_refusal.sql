WITH calls AS (
    SELECT DISTINCT event, event_time, record.message_id,
           regexp_extract(regexp_replace(record.patient_phone, '\D', '', 'g'), '\d{9}$') AS phone_key
    FROM call_events
    WHERE record.message_id IS NOT NULL AND event_time > '1970-01-01' AND phone_key NOT IN ('', '000000000')
), refusals AS (
    SELECT phone_key, min(event_time) AS refused_at FROM calls WHERE event = 'noConsent' GROUP BY 1
)
SELECT phone_key, refused_at, count(*) AS later_calls, count(DISTINCT message_id) AS reports,
       max(event_time) AS last_call_at
FROM calls
JOIN refusals USING (phone_key)
WHERE event IN ('called', 'attempted') AND event_time > refused_at
GROUP BY ALL
