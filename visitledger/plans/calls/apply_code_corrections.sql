WITH corrections AS (
    SELECT record.message_id, upper(replace(updates.code, 'ß', 'SS')) AS noted
    FROM call_events
    WHERE event = 'called' AND updates.code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record.message_id ORDER BY event_time DESC NULLS LAST, noted DESC) = 1
)
SELECT message_id, code, coalesce(noted, code) AS final_code, final_code IS DISTINCT FROM code AS corrected
FROM dedup_messages
LEFT JOIN corrections USING (message_id)
