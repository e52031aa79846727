SELECT date_trunc('month', training_date)::DATE AS cohort_month, p.treat, period_no, count(*) AS workers,
       count(*) FILTER (reports > 0) AS active,
       count(*) FILTER (reports > 0 AND previous_reports = 0) AS returned,
       active / workers AS active_share
FROM worker_period_panel p
JOIN worker_directory USING (payment_phone)
GROUP BY 1, 2, 3
