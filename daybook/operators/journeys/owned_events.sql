SELECT * FROM ({{usage_events}}) LEFT JOIN ({{visitor_owners}}) USING (visitor_id)
