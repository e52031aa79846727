SELECT message_id, report_time, sender_phone, payment_phone, chw_district, service_date, training, invalid
FROM attributed_submissions
