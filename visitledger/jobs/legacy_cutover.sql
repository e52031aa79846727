WITH logged AS (
    SELECT message_id, list(DISTINCT event) AS events FROM event_backfill GROUP BY message_id
), flagged AS (
    SELECT m.*, list_contains(events, 'called') IS TRUE AS now_called,
           list_contains(events, 'attempted') IS TRUE AS now_attempted,
           list_contains(events, 'noConsent') IS TRUE AS now_refused
    FROM enriched_messages m
    LEFT JOIN logged USING (message_id)
)
SELECT message_id, payment_phone, chw_district, service_date, training, invalid,
       now_called AS called, now_attempted AS attempted, now_refused AS no_consent,
       concat_ws(',', if(now_called > f.called, 'called', NULL), if(now_attempted > f.attempted, 'attempted', NULL),
                 if(now_refused > f.no_consent, 'no_consent', NULL)) AS gained
FROM flagged f
