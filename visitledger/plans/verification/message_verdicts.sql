SELECT coalesce(quoted.message_id, nearest.message_id) AS message_id, count(*) AS answers,
       count(quoted.message_id) AS linked_by_id, bool_or(provided_care) AS confirmed
FROM clean_survey
LEFT JOIN nearest_encounters nearest USING (page_id, item_no)
LEFT JOIN attributed_messages quoted ON messageid = quoted.message_id
WHERE coalesce(quoted.message_id, nearest.message_id) IS NOT NULL
GROUP BY 1
