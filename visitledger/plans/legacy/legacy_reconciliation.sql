SELECT message_id, count(*) AS documents, coalesce(any_value(copies), 0) AS raw_copies,
       count(*) FILTER (l.called AND f.called IS NOT TRUE) > 0 AS called_missing,
       count(*) FILTER (l.no_consent AND f.no_consent IS NOT TRUE) > 0 AS no_consent_missing,
       count(*) FILTER (len(attempts) > 0 AND attempted IS NOT TRUE) > 0 AS attempted_missing
FROM legacy_records l
LEFT JOIN dedup_messages USING (message_id)
LEFT JOIN event_flags f USING (message_id)
GROUP BY message_id
HAVING raw_copies = 0 OR called_missing OR no_consent_missing OR attempted_missing
