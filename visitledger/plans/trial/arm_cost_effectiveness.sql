WITH arms AS (
    SELECT treat, sum(counted)::BIGINT AS counted FROM capped_counts GROUP BY treat
), costs AS (
    SELECT treat, sum(if(role = 'worker', payment, 0))::BIGINT AS worker_cost,
           sum(if(role = 'supervisor', payment, 0))::BIGINT AS supervisor_cost
    FROM priced_payments
    GROUP BY treat
), checks AS (
    SELECT treat, count(v.confirmed) AS checked, count(*) FILTER (v.confirmed) AS confirmed
    FROM message_pay_status
    JOIN worker_directory USING (payment_phone)
    LEFT JOIN message_verdicts v USING (message_id)
    WHERE status = 'payable'
    GROUP BY treat
)
SELECT arms.treat, counted, worker_cost, supervisor_cost, checked, confirmed,
       (worker_cost + supervisor_cost) / (counted * nullif(confirmed, 0) / checked) AS cost_per_true_visit
FROM arms
JOIN costs ON costs.treat IS NOT DISTINCT FROM arms.treat
JOIN checks ON checks.treat IS NOT DISTINCT FROM arms.treat
