WITH page_sets AS (
    SELECT visitor_id, string_agg(DISTINCT label, '+' ORDER BY label) AS labels
    FROM ({{reported_events}})
    JOIN ({{listed_ids}}) USING (kind, target_id)
    WHERE kind = 'page' AND num_events > 0
    GROUP BY visitor_id
)
SELECT segment, coalesce(labels, '') AS page_set, count(*) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS segment_share
FROM ({{configured_members}})
LEFT JOIN page_sets USING (visitor_id)
GROUP BY segment, page_set
