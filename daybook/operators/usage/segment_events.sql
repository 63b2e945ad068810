SELECT segment, kind, target_id, visitor_id, event_day, num_events
FROM ({{reported_events}})
JOIN ({{configured_members}}) USING (visitor_id)
SEMI JOIN ({{listed_ids}}) USING (kind, target_id)
