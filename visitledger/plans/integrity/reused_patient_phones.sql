WITH numbers AS (
    SELECT payment_phone AS number FROM worker_directory WHERE rostered
    UNION
    SELECT reporting_number FROM load_roster WHERE reporting_number IS NOT NULL
), phones AS (
    SELECT phone_key, count(*) AS messages, count(DISTINCT name_key) AS patients,
           count(DISTINCT payment_phone) AS workers,
           phone_key IN (SELECT right(regexp_replace(number, '\D', '', 'g'), 9) FROM numbers) AS worker_owned
    FROM patient_keyed_messages
    WHERE NOT training AND phone_key IS NOT NULL
    GROUP BY phone_key
)
SELECT * FROM phones WHERE patients >= 5 OR worker_owned
