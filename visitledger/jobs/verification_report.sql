WITH recent AS (
    SELECT * FROM enriched_messages WHERE service_date >= DATE '2018-12-01' - 9999 * 7
), exact AS (
    SELECT * FROM encounter_pairs SEMI JOIN recent USING (message_id) WHERE visit_date = service_date
), lines AS (
    SELECT message_id, visit_date, provided_care, true AS called_survey, 'exact' AS match_pass FROM exact
    UNION ALL
    SELECT message_id, NULL, NULL, NULL, 'none' FROM recent ANTI JOIN exact USING (message_id)
    UNION ALL
    SELECT message_id, visit_date, provided_care, true, 'relaxed'
    FROM encounter_pairs ANTI JOIN exact USING (page_id, item_no)
)
SELECT * EXCLUDE (message_id) RENAME (called AS called_app) FROM recent JOIN lines USING (message_id)
