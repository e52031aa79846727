SELECT payment_phone, k::INTEGER AS period_no,
       (training_date + 1 + to_months(k::INTEGER))::DATE AS period_start,
       (training_date + 1 + to_months(k::INTEGER + 1))::DATE AS payment_due
FROM (SELECT *, unnest(range(date_diff('month', training_date, DATE '2018-12-01') + 1)) AS k FROM worker_directory)
WHERE payment_due <= '2018-12-01'
