SELECT payment_phone, payment_due, count(*) AS reports, least(count(*), 30) AS counted,
       worker_name, phone_ps, treat, chw_district
FROM message_pay_status
JOIN worker_directory USING (payment_phone)
WHERE status = 'payable'
GROUP BY ALL
