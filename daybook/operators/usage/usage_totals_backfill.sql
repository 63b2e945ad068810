WITH counted AS (
    SELECT * FROM ({{segment_events}}) JOIN ({{listed_ids}}) USING (kind, target_id)
),
cells AS (
    SELECT segment, kind, label,
           unnest(generate_series(DATE '2024-02-12', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
               AS event_day
    FROM ({{report_cells}})
)
SELECT segment, kind, label, event_day, coalesce(sum(num_events), 0)::BIGINT AS day_total,
       (sum(day_total) OVER (PARTITION BY segment, kind, label ORDER BY event_day))::BIGINT
           AS running_total
FROM cells LEFT JOIN counted USING (segment, kind, label, event_day)
GROUP BY segment, kind, label, event_day
