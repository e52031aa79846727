-- A period's end is the first boundary after the visit, which lies within two months of it.
WITH judged AS (
    SELECT message_id, payment_phone,
           list_min([
               (training_date + 1 + to_months((date_diff('month', training_date, service_date) + k)::INTEGER))::DATE
               FOR k IN [-1, 0, 1, 2]
           ].list_filter(lambda boundary: boundary > service_date)) AS period_end,
           CASE WHEN training THEN 'training'
                WHEN invalid THEN 'after_endline'
                WHEN report_time > service_date + INTERVAL 42 DAY THEN 'late'
                WHEN service_date IS NULL OR training_date IS NULL THEN 'undated'
                WHEN period_end > '2018-12-01' THEN 'open'
                ELSE 'payable' END AS status
    FROM attributed_messages
)
SELECT message_id, payment_phone, status, if(status IN ('open', 'payable'), period_end, NULL) AS payment_due
FROM judged
