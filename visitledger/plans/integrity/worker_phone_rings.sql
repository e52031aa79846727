WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.payment_phone, b.payment_phone AS other
    FROM shared_phone_links a
    JOIN shared_phone_links b USING (phone_key)
), reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.payment_phone, n.other FROM reachable r JOIN neighbours n ON n.payment_phone = r.other
)
SELECT *
FROM (SELECT payment_phone, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY 1)
JOIN (SELECT payment_phone, count(*) AS shared_phones FROM shared_phone_links GROUP BY 1) USING (payment_phone)
