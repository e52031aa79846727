SELECT record.message_id, event_time, bool_or(event IN ('called', 'noConsent')) AS answered
FROM call_events
WHERE event IN ('called', 'attempted', 'noConsent') AND record.message_id IS NOT NULL AND event_time >= '2018-09-01'
GROUP BY 1, 2
