SELECT w.window_start, w.window_start + INTERVAL 7 DAY AS window_end, pages, bad_pages, responses,
       responses > 1000 AS over_limit
FROM range(TIMESTAMP '2018-05-01', TIMESTAMP '2018-12-01', INTERVAL 7 DAY) w(window_start),
LATERAL (
    SELECT count(*) AS pages, count(*) - count(r.page_id) AS bad_pages
    FROM survey_pages p
    LEFT JOIN readable_pages r ON r.page_id = p.page_id
    WHERE p.window_start >= w.window_start AND p.window_start < w.window_start + INTERVAL 7 DAY
),
LATERAL (
    SELECT count(DISTINCT response_id) AS responses
    FROM scan_survey_responses
    WHERE submitted_at >= w.window_start AND submitted_at < w.window_start + INTERVAL 7 DAY
)
