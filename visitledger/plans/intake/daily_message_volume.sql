SELECT report_day, count(service_code) AS messages
FROM (
    SELECT unnest(generate_series(min(report_date)::DATE, max(report_date)::DATE, INTERVAL 1 DAY))::DATE
           AS report_day
    FROM raw_messages
)
LEFT JOIN raw_messages ON report_date::DATE = report_day
GROUP BY report_day
ORDER BY report_day DESC
LIMIT 150
