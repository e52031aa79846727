WITH entries AS (
    SELECT entry_id, chw_district, json_extract_string(if(json_valid(payload), payload, NULL), '$._id') AS message_id,
           row_number() OVER (PARTITION BY chw_district ORDER BY entry_id) AS queue_position
    FROM queue_entries
)
SELECT e.chw_district, queue_position, entry_id, message_id,
       CASE WHEN message_id IS NULL THEN 'unreadable'
            WHEN called IS NULL THEN 'unknown_report'
            WHEN no_consent THEN 'refused'
            WHEN entry_id > min(entry_id) OVER (PARTITION BY e.chw_district, message_id) THEN 'repeated'
            WHEN e.chw_district = 'Test' THEN NULL
            WHEN called THEN 'already_called'
            WHEN training OR service_date IS NULL OR service_date <= '2018-11-03' THEN 'not_auditable'
       END AS reason
FROM entries e
LEFT JOIN enriched_messages USING (message_id)
QUALIFY reason IS NOT NULL
