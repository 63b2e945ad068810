SELECT segment, target_id AS feature_id, coalesce(sum(num_events), 0)::BIGINT AS clicks
FROM (SELECT DISTINCT segment, kind, unnest(target_ids) AS target_id FROM ({{report_cells}}))
LEFT JOIN ({{segment_events}}) USING (segment, kind, target_id)
WHERE kind = 'feature' AND target_id IS NOT NULL
GROUP BY ALL
