SELECT chw_district AS payee, payment_due, (10000 + 500 * sum(counted))::BIGINT AS payment,
       sum(reports)::BIGINT AS reports, row_number() OVER (ORDER BY payment_due, chw_district) AS line_no
FROM capped_counts
WHERE chw_district IS NOT NULL
GROUP BY chw_district, payment_due
