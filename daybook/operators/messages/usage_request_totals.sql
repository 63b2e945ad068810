WITH daily AS (
    SELECT kind, segment_id, target_id, event_day, sum(num_events) AS events
    FROM ({{usage_events}})
    JOIN (SELECT DISTINCT * FROM segment_members) USING (visitor_id)
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN kind IN ('page', 'feature') AND segment_id IS NOT NULL AND target_id IS NOT NULL
             AND first_day IS NOT NULL AND last_day IS NOT NULL
            THEN (SELECT coalesce(sum(events), 0)::BIGINT FROM daily
                  WHERE kind = request.kind AND segment_id = request.segment_id
                    AND target_id = request.target_id
                    AND event_day BETWEEN first_day AND last_day) END AS total
FROM ({{request_days}}) AS request
