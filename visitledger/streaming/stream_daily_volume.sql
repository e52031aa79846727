SELECT report_time::DATE AS report_day, chw_district, count(*) AS messages, max(report_time) AS last_report
FROM attributed_submissions
WHERE report_time IS NOT NULL AND code IS NOT NULL
GROUP BY 1, 2
