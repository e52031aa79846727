WITH uploads AS (
    SELECT * FROM sheet_versions WHERE prefix = 'chw_database/'
), listings AS (
    SELECT reporting_number, training_date, phone_ps, treat, chw_district, age, last_modified
    FROM typed_roster_rows
    JOIN uploads USING (file_id)
    WHERE reporting_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_id, reporting_number)
), islands AS (
    SELECT *, age - row_number() OVER (
        PARTITION BY reporting_number, training_date, phone_ps, treat, chw_district ORDER BY age
    ) AS island
    FROM listings
), spells AS (
    SELECT reporting_number, training_date, phone_ps, treat, chw_district, island,
           min(last_modified) AS valid_from, min(age) AS last_age
    FROM islands
    GROUP BY ALL
)
SELECT reporting_number,
       (row_number() OVER (PARTITION BY reporting_number ORDER BY last_age DESC))::INTEGER AS spell_no,
       training_date, phone_ps, treat, chw_district, valid_from, uploads.last_modified AS valid_to
FROM spells
LEFT JOIN uploads ON age = last_age - 1
