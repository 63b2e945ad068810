SELECT kind,
       CASE WHEN event_day IS NULL THEN 'no_day'
            WHEN target_id IS NULL THEN 'no_target'
            WHEN visitor_id IS NULL THEN 'no_visitor'
            WHEN num_events IS NULL THEN 'no_count'
            ELSE 'loaded' END AS verdict,
       loaded_at::DATE AS load_day, count(*) AS row_count,
       coalesce(sum(num_events), 0)::BIGINT AS event_total, count(DISTINCT event_day) AS event_days
FROM ({{usage_events}})
GROUP BY ALL
