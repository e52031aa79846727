SELECT payment_phone, count(*) FILTER (report_time < '2018-10-01') AS recent_messages,
       max(report_time) < '2018-10-01' AS dropped
FROM attributed_messages
WHERE NOT training AND report_time >= '2018-09-03' AND report_time < '2018-10-29'
GROUP BY 1
HAVING recent_messages > 0
