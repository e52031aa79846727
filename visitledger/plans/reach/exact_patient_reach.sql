-- The true counts that the sketches estimate.
SELECT CASE grouping(chw_district, service_month) WHEN 0 THEN 'month' WHEN 1 THEN 'district' ELSE 'total' END AS grain,
       chw_district, service_month, count(*) AS visits, count(DISTINCT (phone_key, name_key)) AS patients
FROM (SELECT *, date_trunc('month', service_date)::DATE AS service_month FROM patient_keyed_messages)
WHERE NOT training AND service_date IS NOT NULL AND phone_key IS NOT NULL AND name_key IS NOT NULL
GROUP BY ROLLUP (chw_district, service_month)
HAVING count(*) > 0
