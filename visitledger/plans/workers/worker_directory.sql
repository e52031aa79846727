WITH listed AS (
    SELECT coalesce(new_payment_number, reporting_number) AS payment_phone, r.*
    FROM load_roster r
    LEFT JOIN load_crosswalk ON reporting_number = old_number
    WHERE reporting_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY payment_phone)
), ended AS (
    SELECT coalesce(new_payment_number, reporting_number) AS payment_phone, arg_max(endline, row_id) AS endline
    FROM load_endline
    LEFT JOIN load_crosswalk ON reporting_number = old_number
    GROUP BY 1
)
SELECT payment_phone, row_id IS NOT NULL AS rostered,
       worker_name, training_date, phone_ps, treat, chw_district, chw_area, endline
FROM listed
FULL JOIN ended USING (payment_phone)
