SELECT chw_district, coalesce(entries, 0) AS old_size, coalesce(calls, 0)::BIGINT AS loaded,
       coalesce(in_need, 0) AS workers, coalesce(calls, entries)::BIGINT AS new_size
FROM (SELECT chw_district, count(*) AS entries FROM queue_entries GROUP BY 1)
FULL JOIN (
    SELECT chw_district, sum(needed) AS calls, count(*) AS in_need FROM call_quotas WHERE needed > 0 GROUP BY 1
) USING (chw_district)
WHERE chw_district IS NOT NULL
