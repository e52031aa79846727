SELECT question, date_trunc('month', submitted_at)::DATE AS submit_month, count(*) AS answers,
       count(*) FILTER (json_extract_string(answer, '$.boolean') = 'true') AS yes_answers,
       count(*) FILTER (json_extract_string(answer, '$.boolean') = 'false') AS no_answers,
       count(*) FILTER (json_type(answer, '$.text') = 'VARCHAR') AS text_answers,
       avg(try_cast(answer ->> '$.number' AS DOUBLE)) AS mean_number
FROM (
    SELECT *
    FROM scan_survey_responses
    WHERE response_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY page_id, item_no) = 1
)
JOIN first_answers USING (page_id, item_no)
GROUP BY 1, 2
