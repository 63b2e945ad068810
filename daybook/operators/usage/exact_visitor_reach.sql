SELECT segment, kind, target_id, period, count(DISTINCT visitor_id) AS visitors
FROM (SELECT *, unnest([strftime(event_day, '%Y-%m'), 'all']) AS period FROM ({{usage_events}}))
JOIN ({{configured_members}}) USING (visitor_id)
WHERE num_events > 0 AND event_day IS NOT NULL AND target_id IS NOT NULL
GROUP BY ALL
