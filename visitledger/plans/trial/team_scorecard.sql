SELECT *, rank() OVER (league ORDER BY counted DESC) AS team_rank,
       counted / nullif(sum(counted) OVER league, 0) AS district_share
FROM (
    SELECT date_trunc('month', payment_due)::DATE AS due_month, chw_district, phone_ps,
           count(DISTINCT payment_phone) AS workers, count(DISTINCT payment_phone) FILTER (reports > 0) AS active,
           sum(counted)::BIGINT AS counted
    FROM worker_period_panel
    WHERE chw_district IS NOT NULL AND phone_ps IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW league AS (PARTITION BY due_month, chw_district)
