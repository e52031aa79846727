-- Every copy of every message, attributed, dated and flagged on its own merits.
SELECT m.*, coalesce(new_payment_number, sender_phone) AS payment_phone,
       worker_name, training_date, phone_ps, treat, chw_district, chw_area, endline, typed_date,
       CASE WHEN typed_date IS NULL THEN 'unparsed'
            WHEN typed_date > report_time THEN 'future'
            WHEN typed_date < training_date THEN 'before_training'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', typed_date, report_time::DATE) AS service_date,
       NOT coalesce(rostered, false) OR coalesce(service_date <= training_date, false) AS training,
       coalesce(report_time >= endline, false) AS invalid
FROM normalize_messages m
LEFT JOIN typed_dates USING (og_service_date)
LEFT JOIN load_crosswalk ON sender_phone = old_number
LEFT JOIN worker_directory w ON w.payment_phone = coalesce(new_payment_number, sender_phone)
