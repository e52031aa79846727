WITH stored AS (
    SELECT event, event_time, record.message_id, record.sender_phone, record.report_time,
           updates.code AS update_code, false AS inserted
    FROM call_events
), offered AS (
    SELECT 'called' AS event, TIMESTAMP '1970-01-01' AS event_time, * FROM legacy_records WHERE called
    UNION ALL
    SELECT 'noConsent', TIMESTAMP '1970-01-01', * FROM legacy_records WHERE no_consent
    UNION ALL
    SELECT 'attempted', unnest(attempts), * FROM legacy_records
)
SELECT * FROM stored
UNION ALL
SELECT event, event_time, message_id, original_entry.sender_phone_number, original_entry.report_date,
       if(event = 'called', code, NULL), true
FROM offered o
ANTI JOIN stored s
  ON s.event = o.event AND s.event_time IS NOT DISTINCT FROM o.event_time AND s.message_id = o.message_id
QUALIFY row_number() OVER (PARTITION BY event, event_time, message_id ORDER BY legacy_id) = 1
