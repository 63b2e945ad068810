WITH runs AS ({{status_intervals}})
SELECT date_trunc('month', later.valid_from)::DATE AS month_start, earlier.status AS from_status,
       later.status AS to_status, count(*) AS changes, count(DISTINCT later.email) AS emails,
       avg(later.valid_from - earlier.valid_from) AS mean_days
FROM runs AS earlier
JOIN runs AS later ON later.email = earlier.email AND later.valid_from = earlier.valid_to
GROUP BY ALL
