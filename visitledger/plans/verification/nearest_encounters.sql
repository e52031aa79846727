-- The report that each answer is linked to when its quoted id is ignored.
SELECT page_id, item_no, message_id
FROM encounter_pairs
QUALIFY row_number() OVER (PARTITION BY page_id, item_no ORDER BY abs(service_date - visit_date), message_id) = 1
