WITH runs AS ({{status_intervals}}),
outcomes AS (
    SELECT date_trunc('month', due.valid_from)::DATE AS month_start,
           CASE WHEN later.status IS NULL THEN 'open'
                WHEN later.status = 'Conversion' THEN 'recovered'
                WHEN later.status = 'Canceled' THEN 'canceled'
                ELSE 'other' END AS outcome,
           count(*) AS episodes,
           avg(coalesce(later.valid_from, DATE '2024-03-31') - due.valid_from) AS mean_days
    FROM runs AS due
    LEFT JOIN runs AS later ON later.email = due.email AND later.valid_from = due.valid_to
    WHERE due.status = 'Past Due'
    GROUP BY ALL
)
SELECT *, episodes / sum(episodes) OVER (PARTITION BY month_start) AS month_share FROM outcomes
