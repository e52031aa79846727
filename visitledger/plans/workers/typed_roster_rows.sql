-- The rows of all roster versions. DuckDB also reads the years 69 to 99 as 19xx.
SELECT file_id, row_id, z08_2 AS reporting_number, chw_name AS worker_name,
       CASE WHEN regexp_full_match(training_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}')
            THEN try_strptime(training_date, '%d.%m.%y')::DATE END AS training_date,
       contact_number,
       CASE WHEN regexp_full_match(phone_ps, '[0-9]{1,18}(\.0)?')
            THEN try_cast(split_part(phone_ps, '.', 1) AS BIGINT)::VARCHAR END AS phone_ps,
       treat, chw_district, chw_area
FROM roster_rows
