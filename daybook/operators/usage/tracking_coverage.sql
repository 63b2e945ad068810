WITH used AS (
    SELECT kind, target_id, count(*) AS event_rows, sum(num_events) AS event_total,
           sum(num_events) FILTER (visitor_id IN (SELECT visitor_id FROM ({{configured_members}})))
               AS segment_total
    FROM ({{reported_events}})
    GROUP BY kind, target_id
),
listed AS (SELECT kind, target_id, count(*) AS listings FROM ({{listed_ids}}) GROUP BY ALL)
SELECT kind, target_id, coalesce(listings, 0) AS listings, coalesce(event_rows, 0) AS event_rows,
       coalesce(event_total, 0)::BIGINT AS event_total,
       coalesce(segment_total, 0)::BIGINT AS segment_total
FROM used FULL JOIN listed USING (kind, target_id)
WHERE target_id IS NOT NULL
