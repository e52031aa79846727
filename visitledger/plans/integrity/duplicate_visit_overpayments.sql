WITH payable AS (
    SELECT m.*, payment_due,
           phone_key IS NULL OR name_key IS NULL OR code IS NULL OR row_number() OVER (
               PARTITION BY phone_key, name_key, code, service_date ORDER BY report_time, message_id
           ) = 1 AS is_first
    FROM patient_keyed_messages m
    JOIN message_pay_status USING (message_id)
    WHERE status = 'payable'
), counts AS (
    SELECT corrected, payment_phone, phone_ps, treat, payment_due, least(count(*), 30) AS counted
    FROM (SELECT *, unnest([false, true]) AS corrected FROM payable)
    WHERE is_first OR NOT corrected
    GROUP BY ALL
), amounts AS (
    SELECT corrected, 'worker' AS role, payment_phone AS number, payment_due,
           10000 + counted * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS amount
    FROM counts
    UNION ALL
    SELECT corrected, 'supervisor', phone_ps, payment_due,
           10000 + sum(counted) * CASE arg_min(treat, payment_phone) WHEN 1 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END
    FROM counts
    WHERE phone_ps IS NOT NULL
    GROUP BY corrected, phone_ps, payment_due
)
SELECT role, number, payment_due, sum(if(corrected, 0, amount))::BIGINT AS payment,
       sum(if(corrected, amount, 0))::BIGINT AS corrected_payment, corrected_payment - payment AS difference
FROM amounts
GROUP BY role, number, payment_due
HAVING corrected_payment <> payment
