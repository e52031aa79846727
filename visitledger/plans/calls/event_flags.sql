SELECT record.message_id,
       count(*) FILTER (event = 'called') > 0 AS called,
       count(*) FILTER (event = 'attempted') > 0 AS attempted,
       count(*) FILTER (event = 'noConsent') > 0 AS no_consent
FROM call_events
WHERE record.message_id IS NOT NULL
GROUP BY 1
