SELECT m.* EXCLUDE (typed_date, outcome), coalesce(called, false) AS called,
       coalesce(attempted, false) AS attempted, coalesce(no_consent, false) AS no_consent
FROM attributed_messages m
LEFT JOIN event_flags USING (message_id)
