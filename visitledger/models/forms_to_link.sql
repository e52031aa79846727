SELECT page_id, item_no, message_id AS true_id,
       coalesce(message_id IS NOT NULL AND submitted_at >= '2018-10-01', false) AS held_out
FROM clean_survey
LEFT JOIN dedup_messages ON messageid = message_id
