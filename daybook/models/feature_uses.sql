SELECT visitor_id, feature_id, event_day, num_events
FROM feature_events
WHERE visitor_id IS NOT NULL AND feature_id IS NOT NULL AND num_events > 0
