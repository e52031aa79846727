WITH daily AS (
    SELECT chw_district, report_time::DATE AS day, count(*) AS reports
    FROM attributed_messages
    WHERE NOT training AND chw_district IS NOT NULL
    GROUP BY 1, 2
), wanted AS (
    SELECT DISTINCT chw_district, unnest(range(14))::INTEGER AS ahead FROM daily WHERE day < '2018-11-17'
)
SELECT w.chw_district, DATE '2018-11-17' + ahead AS report_day, coalesce(later.reports, 0) AS actual,
       coalesce(earlier.reports, 0) AS baseline
FROM wanted w
LEFT JOIN daily later ON later.chw_district = w.chw_district AND later.day = DATE '2018-11-17' + ahead
LEFT JOIN daily earlier ON earlier.chw_district = w.chw_district AND earlier.day = DATE '2018-11-10' + ahead % 7
