WITH used AS (
    SELECT visitor_id, kind, label, count(DISTINCT event_day) AS days
    FROM ({{reported_events}})
    JOIN ({{listed_ids}}) USING (kind, target_id)
    WHERE num_events > 0
    GROUP BY ALL
)
SELECT segment, label AS feature_group, count(visitor_id) AS members, count(days) AS adopters,
       count(*) FILTER (days > 1) AS repeaters, adopters / nullif(members, 0) AS adoption
FROM ({{report_cells}})
LEFT JOIN ({{configured_members}}) USING (segment)
LEFT JOIN used USING (visitor_id, kind, label)
WHERE kind = 'feature'
GROUP BY segment, label
