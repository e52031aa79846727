WITH visits AS (
    SELECT m.*, (
        SELECT date_diff('microsecond', m.report_time, min(event_time)) / 3600e6
        FROM call_events
        WHERE event = 'called' AND record.message_id = m.message_id AND event_time >= m.report_time
    ) AS wait
    FROM enriched_messages m
    WHERE NOT training AND service_date IS NOT NULL
), weeks AS (
    SELECT chw_district, date_trunc('week', service_date)::DATE AS week_start, count(*) AS reports,
           count(*) FILTER (no_consent) AS refused,
           count(*) FILTER (NOT no_consent AND v.called) AS called,
           count(*) FILTER (NOT no_consent AND NOT v.called AND attempted) AS unreached,
           median(wait) FILTER (NOT no_consent) AS median_wait_hours
    FROM visits v
    GROUP BY 1, 2
)
SELECT * EXCLUDE (median_wait_hours), called / nullif(reports - refused, 0) AS coverage, median_wait_hours
FROM weeks
