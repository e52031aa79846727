WITH marked AS (
    SELECT sender_phone_number AS sender_phone, report_date,
           report_date > lag(report_date) OVER (PARTITION BY sender_phone_number ORDER BY report_date)
                         + INTERVAL 10 MINUTE AS opens
    FROM raw_messages
    WHERE report_date IS NOT NULL AND sender_phone_number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender_phone ORDER BY report_date) AS sitting FROM marked
)
SELECT sender_phone, min(report_date) AS first_report, max(report_date) AS last_report, count(*) AS messages,
       count(*) >= 10 AS burst
FROM numbered
GROUP BY sender_phone, sitting
