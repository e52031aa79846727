-- The reading of each distinct date text among the submissions.
SELECT og_service_date,
       CASE WHEN regexp_full_match(dotted, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND dotted NOT LIKE '%0000'
            THEN try_strptime(dotted, '%d.%m.%Y')::DATE END AS typed_date
FROM (
    SELECT DISTINCT service_date AS og_service_date,
           ltrim(regexp_replace(service_date, '[^0-9]+', '.', 'g'), '.') AS dotted
    FROM raw_messages
)
