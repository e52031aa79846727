-- The true counts that the sketches estimate.
SELECT report_day, count(*) AS messages, count(DISTINCT sender_phone_number) AS senders,
       count(DISTINCT patient_phone_number) AS patient_phones
FROM (SELECT DISTINCT report_date::DATE AS report_day FROM raw_messages)
JOIN raw_messages ON report_date::DATE BETWEEN report_day - 27 AND report_day
GROUP BY report_day
