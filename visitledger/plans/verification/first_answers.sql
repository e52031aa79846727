-- Each form's first answer to each question.
SELECT page_id, item_no, json_extract_string(answer, '$.field.id') AS question, arg_min(answer, place) AS answer
FROM (
    SELECT page_id, item_no, generate_subscripts(answers, 1) AS place, unnest(answers) AS answer
    FROM (SELECT *, json_extract(item, '$.answers[*]') AS answers FROM survey_forms)
)
WHERE question IS NOT NULL
GROUP BY 1, 2, 3
