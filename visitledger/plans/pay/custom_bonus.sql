SELECT payment_phone, payment_due, counted,
       CASE WHEN treat IN (2, 3) AND counted <= 10 THEN 1000 * counted
            WHEN treat IN (2, 3) THEN 10000 + 2500 * (counted - 10)
            ELSE 0 END AS bonus,
       counted * CASE treat WHEN 2 THEN 2000 WHEN 3 THEN 1000 ELSE 0 END AS standard_bonus,
       10000 + bonus AS payment
FROM capped_counts
