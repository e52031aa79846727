SELECT *
FROM (
    SELECT event, event_time, record.message_id,
           CASE WHEN record.message_id IS NULL THEN 'no_id'
                WHEN coalesce(event, '') NOT IN ('called', 'attempted', 'noConsent') THEN 'unknown_event'
                WHEN record.message_id NOT IN (SELECT message_id FROM normalize_messages) THEN 'unknown_message'
           END AS problem
    FROM call_events
)
WHERE problem IS NOT NULL
