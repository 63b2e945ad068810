SELECT kind, event_day, coalesce(sum(num_events), 0)::BIGINT AS event_total,
       epoch_ms(event_day::TIMESTAMP)::VARCHAR AS epoch_ms
FROM ({{usage_events}})
WHERE event_day IS NOT NULL
GROUP BY kind, event_day
