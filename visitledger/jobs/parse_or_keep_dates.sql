SELECT legacy_id, if(parsed IS NULL, service_date, NULL) AS service_date,
       coalesce(parsed, service_time) AS service_time, parsed IS NOT NULL AS converted
FROM (
    SELECT *, CASE WHEN regexp_full_match(service_date, '\d\d?\.\d\d?\.\d{4}') AND service_date NOT LIKE '%0000'
                   THEN try_strptime(service_date, '%d.%m.%Y') END AS parsed
    FROM legacy_messages
)
