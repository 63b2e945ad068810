SELECT 'page' AS kind, page_id AS target_id, visitor_id, event_day, num_events, loaded_at
FROM page_events
UNION ALL
SELECT 'feature', feature_id, visitor_id, event_day, num_events, loaded_at FROM feature_events
