SELECT levels.treat, levels.reports, count(*) FILTER (c.reports = levels.reports) AS stopped, count(*) AS reached,
       stopped / reached AS stop_rate, levels.reports >= 30 AS cap_reached
FROM (SELECT DISTINCT treat, reports FROM capped_counts) levels
JOIN capped_counts c ON c.treat IS NOT DISTINCT FROM levels.treat AND c.reports >= levels.reports
GROUP BY 1, 2
