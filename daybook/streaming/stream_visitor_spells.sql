WITH days AS (
    SELECT visitor_id, event_day, sum(num_events) AS events,
           event_day - lag(event_day) OVER (PARTITION BY visitor_id ORDER BY event_day) AS gap
    FROM ({{usage_events}})
    WHERE visitor_id IS NOT NULL AND event_day IS NOT NULL AND num_events > 0
    GROUP BY visitor_id, event_day
)
SELECT visitor_id, min(event_day) AS first_day, max(event_day) AS last_day, count(*) AS active_days,
       sum(events)::BIGINT AS event_total
FROM (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY visitor_id ORDER BY event_day) AS spell
    FROM days
)
GROUP BY visitor_id, spell
