SELECT payment_phone, payment_due, count(*) AS reports,
       10000 + least(count(*), 30) * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS accrued,
       status = 'payable' AS closed
FROM message_pay_status
JOIN worker_directory USING (payment_phone)
WHERE status IN ('payable', 'open')
GROUP BY payment_phone, payment_due, treat, status
