WITH rates AS (
    SELECT payment_phone, count(*) AS n, count(*) FILTER (confirmed) AS yes, yes / n AS p, 1.96::DOUBLE AS z
    FROM attributed_messages
    JOIN message_verdicts USING (message_id)
    WHERE NOT training
    GROUP BY payment_phone
)
SELECT payment_phone, n AS checked, yes AS confirmed, p AS confirm_rate,
       if(yes = n, 1, (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
           AS upper_bound,
       upper_bound < sum(yes) OVER () / sum(n) OVER () AS suspect
FROM rates
