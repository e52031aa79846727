SELECT *, (sum(total_pay) OVER (PARTITION BY payee ORDER BY due_month))::BIGINT AS paid_to_date
FROM (
    SELECT if(role = 'worker', number, coalesce(new_payment_number, number)) AS payee,
           date_trunc('month', payment_due)::DATE AS due_month,
           coalesce(sum(payment) FILTER (role = 'worker'), 0)::BIGINT AS worker_pay,
           coalesce(sum(payment) FILTER (role = 'supervisor'), 0)::BIGINT AS supervisor_pay,
           sum(payment)::BIGINT AS total_pay
    FROM payroll
    LEFT JOIN load_crosswalk ON number = old_number
    GROUP BY 1, 2
)
