SELECT message_id, NOT confirmed AS denied
FROM attributed_messages
LEFT JOIN message_verdicts USING (message_id)
WHERE NOT training AND report_time >= '2018-09-01'
