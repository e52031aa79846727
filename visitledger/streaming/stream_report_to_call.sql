SELECT m.message_id, event, event_time, min(m.report_time) AS report_time,
       date_diff('microsecond', min(m.report_time), event_time) // 1000000 AS wait_seconds
FROM call_events
JOIN normalize_messages m
  ON m.message_id = record.message_id AND event_time BETWEEN m.report_time AND m.report_time + INTERVAL 28 DAY
WHERE event IN ('called', 'attempted', 'noConsent')
GROUP BY 1, 2, 3
