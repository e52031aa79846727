SELECT payment_phone, chw_district, count(*) AS reports, count(*) FILTER (m.called) AS called,
       (count(*) + 4) // 5 - count(*) FILTER (m.called) AS needed
FROM enriched_messages m
WHERE NOT training AND NOT no_consent AND service_date > '2018-11-03'
GROUP BY payment_phone, chw_district
