SELECT page_id, window_start, json_extract(body, '$.items[*]') AS items
FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM survey_pages)
WHERE json_type(body, '$.items') = 'ARRAY'
