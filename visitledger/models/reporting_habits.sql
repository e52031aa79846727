SELECT payment_phone, count(*) AS messages, count(DISTINCT report_time::DATE) AS active_days,
       avg((hour(report_time) >= 22 OR hour(report_time) < 5)::INTEGER) AS night_share,
       avg(report_time::DATE - service_date) AS mean_lag_days
FROM attributed_messages
WHERE NOT training AND report_time IS NOT NULL
GROUP BY 1
