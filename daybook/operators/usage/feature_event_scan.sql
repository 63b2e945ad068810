SELECT target_id AS feature_id, visitor_id, event_day, num_events
FROM ({{reported_events}})
SEMI JOIN ({{listed_ids}}) USING (kind, target_id)
WHERE kind = 'feature'
