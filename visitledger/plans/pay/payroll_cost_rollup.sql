SELECT CASE grouping(chw_district, treat, due_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'arm' WHEN 3 THEN 'district' ELSE 'total' END AS grain,
       chw_district, treat, due_month, count(DISTINCT payment_phone) AS workers, count(*) AS payments,
       sum(paid.reports)::BIGINT AS reports, sum(paid.reports - counted)::BIGINT AS over_cap,
       sum(payment)::BIGINT AS cost
FROM (
    SELECT c.*, payment, date_trunc('month', c.payment_due)::DATE AS due_month
    FROM capped_counts c
    JOIN payroll p ON role = 'worker' AND number = payment_phone AND p.payment_due = c.payment_due
) paid
GROUP BY ROLLUP (chw_district, treat, due_month)
HAVING count(*) > 0
