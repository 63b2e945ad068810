WITH counted AS (
    SELECT * FROM ({{reported_events}})
    JOIN ({{configured_members}}) USING (visitor_id)
    JOIN ({{listed_ids}}) USING (kind, target_id)
)
SELECT segment, kind, label, segment_pos, label_pos, coalesce(sum(num_events), 0)::BIGINT AS total
FROM ({{report_cells}})
LEFT JOIN counted USING (segment, kind, label)
GROUP BY ALL
