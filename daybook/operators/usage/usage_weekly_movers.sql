WITH weeks AS (
    SELECT unnest(generate_series(DATE '2023-07-10', DATE '2024-03-25', INTERVAL 7 DAY))::DATE
               AS week_start
),
compared AS (
    SELECT kind, week_start, target_id,
           coalesce(sum(num_events) FILTER (event_day >= week_start), 0)::BIGINT AS week_total,
           coalesce(sum(num_events) FILTER (event_day < week_start), 0)::BIGINT AS previous_total,
           week_total - previous_total AS delta
    FROM weeks
    JOIN ({{usage_events}}) ON event_day BETWEEN week_start - 7 AND week_start + 6
    WHERE target_id IS NOT NULL
    GROUP BY kind, week_start, target_id
)
SELECT kind, week_start,
       (row_number() OVER (PARTITION BY kind, week_start ORDER BY abs(delta) DESC, target_id))::INT
           AS place,
       target_id, week_total, previous_total, delta
FROM compared
WHERE delta <> 0
QUALIFY place <= 5
