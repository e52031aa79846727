SELECT *
FROM (
    SELECT payment_phone, report_time AS silent_from,
           lead(report_time) OVER (PARTITION BY payment_phone ORDER BY report_time) AS resumed_at, w.phone_ps
    FROM attributed_submissions
    JOIN worker_directory w USING (payment_phone)
    WHERE rostered AND report_time IS NOT NULL
)
WHERE coalesce(resumed_at, (SELECT max(report_date) FROM raw_messages)) >= silent_from + INTERVAL 14 DAY
