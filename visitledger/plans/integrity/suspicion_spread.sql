WITH RECURSIVE rates AS (
    SELECT payment_phone, coalesce(avg((NOT confirmed)::INTEGER), 0) AS denial_rate
    FROM attributed_messages
    LEFT JOIN message_verdicts USING (message_id)
    WHERE NOT training
    GROUP BY 1
), scores AS (
    SELECT *, denial_rate AS suspicion, 0 AS step FROM rates
    UNION ALL
    SELECT payment_phone, denial_rate, (denial_rate + coalesce(avg(taint), denial_rate)) / 2, step + 1
    FROM (
        SELECT *, if(phone_key IS NULL, NULL, avg(suspicion) OVER (PARTITION BY phone_key)) AS taint
        FROM scores
        LEFT JOIN shared_phone_links USING (payment_phone)
        WHERE step < 10
    )
    GROUP BY payment_phone, denial_rate, step
)
SELECT payment_phone, denial_rate, suspicion FROM scores WHERE step = 10
