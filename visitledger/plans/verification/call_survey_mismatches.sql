SELECT message_id, chw_district,
       CASE WHEN answers > 0 AND no_consent THEN 'surveyed_despite_refusal'
            WHEN answers > 0 AND NOT called THEN 'survey_without_call'
            WHEN answers IS NULL AND called THEN 'call_without_survey' END AS mismatch,
       confirmed
FROM enriched_messages
LEFT JOIN message_verdicts USING (message_id)
WHERE mismatch IS NOT NULL
