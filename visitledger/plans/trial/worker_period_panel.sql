WITH served AS (
    SELECT payment_phone, period_no, payment_due, w.treat, w.phone_ps, w.chw_district,
           coalesce(reports, 0) AS reports, coalesce(counted, 0) AS counted
    FROM pay_period_calendar
    JOIN worker_directory w USING (payment_phone)
    LEFT JOIN capped_counts USING (payment_phone, payment_due)
    WHERE endline IS NULL OR period_start < endline
), runs AS (
    SELECT *, lag(reports) OVER periods AS previous_reports, count(*) FILTER (reports > 0) OVER periods AS run
    FROM served
    WINDOW periods AS (PARTITION BY payment_phone ORDER BY period_no)
)
SELECT * EXCLUDE (run),
       count(*) FILTER (reports = 0) OVER (PARTITION BY payment_phone, run ORDER BY period_no) AS idle_run
FROM runs
