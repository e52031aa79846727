WITH visits AS (
    SELECT DISTINCT phone_key, name_key, service_date, code
    FROM patient_keyed_messages
    WHERE NOT training AND phone_key IS NOT NULL AND name_key IS NOT NULL AND code IS NOT NULL
      AND service_date IS NOT NULL
), steps AS (
    SELECT code, lead(code) OVER patient AS next_code, lead(service_date) OVER patient - service_date AS gap
    FROM visits
    WINDOW patient AS (PARTITION BY phone_key, name_key ORDER BY service_date, code)
)
SELECT code, next_code, count(*) AS visits, count(*) FILTER (gap <= 30) AS within_30_days,
       avg(gap) AS mean_gap_days
FROM steps
GROUP BY ALL
