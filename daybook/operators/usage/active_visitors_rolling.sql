WITH active AS (
    SELECT DISTINCT segment, visitor_id, event_day AS day
    FROM ({{usage_events}})
    JOIN ({{configured_members}}) USING (visitor_id)
    WHERE num_events > 0
),
cells AS (
    SELECT segment,
           unnest(generate_series(DATE '2023-07-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
               AS event_day
    FROM dim_segment
)
SELECT cells.segment, event_day,
       count(DISTINCT visitor_id) FILTER (day = event_day) AS daily,
       count(DISTINCT visitor_id) FILTER (day > event_day - 7) AS weekly,
       count(DISTINCT visitor_id) AS monthly, daily / nullif(monthly, 0) AS stickiness
FROM cells
LEFT JOIN active ON active.segment = cells.segment AND day BETWEEN event_day - 29 AND event_day
GROUP BY cells.segment, event_day
