SELECT credited.payment_phone AS credited_phone, losing.payment_phone AS losing_phone,
       count(DISTINCT message_id) AS shared_reports,
       coalesce(credited.phone_ps = losing.phone_ps, false) AS same_team
FROM attributed_messages credited
JOIN attributed_submissions losing USING (message_id)
WHERE credited.payment_phone <> losing.payment_phone
GROUP BY ALL
