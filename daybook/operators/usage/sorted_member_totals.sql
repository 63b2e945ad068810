SELECT segment, kind, list(total ORDER BY total) AS totals
FROM (
    SELECT segment, kind, visitor_id, sum(num_events) AS total
    FROM ({{reported_events}})
    JOIN ({{configured_members}}) USING (visitor_id)
    WHERE num_events > 0
    GROUP BY ALL
)
GROUP BY ALL
