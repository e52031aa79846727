-- The payments of both roles, with the arm under which each is priced.
WITH teams AS (
    SELECT phone_ps, payment_due, sum(reports)::BIGINT AS reports, sum(counted)::BIGINT AS counted,
           arg_min(treat, payment_phone) FILTER (treat IS NOT NULL) AS treat
    FROM capped_counts
    WHERE phone_ps IS NOT NULL
    GROUP BY phone_ps, payment_due
)
SELECT 'worker' AS role, payment_phone AS number,
       10000 + counted * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS payment,
       reports, payment_due, treat
FROM capped_counts
UNION ALL
SELECT 'supervisor', phone_ps, 10000 + counted * CASE treat WHEN 1 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END,
       reports, payment_due, treat
FROM teams
