WITH marked AS (
    SELECT m.*, coalesce(rostered, false) AS rostered
    FROM patient_keyed_messages m
    LEFT JOIN worker_directory USING (payment_phone)
    WHERE payment_phone IS NOT NULL
), links AS (
    SELECT DISTINCT payment_phone, rostered, phone_key FROM marked
), best AS (
    SELECT stranger.payment_phone, worker.payment_phone AS likely_worker, count(*) AS shared
    FROM links stranger
    JOIN links worker USING (phone_key)
    WHERE NOT stranger.rostered AND worker.rostered
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stranger.payment_phone ORDER BY shared DESC, likely_worker) = 1
)
SELECT payment_phone, count(*) AS messages, min(report_time) AS first_seen, max(report_time) AS last_seen,
       likely_worker, coalesce(shared, 0) AS shared_phones
FROM marked
LEFT JOIN best USING (payment_phone)
WHERE NOT rostered
GROUP BY ALL
