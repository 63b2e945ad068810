WITH totals AS (
    SELECT segment, visitor_id,
           coalesce(sum(num_events) FILTER (kind = 'page'), 0)::BIGINT AS views,
           coalesce(sum(num_events) FILTER (kind = 'feature'), 0)::BIGINT AS clicks
    FROM ({{reported_events}})
    JOIN ({{configured_members}}) USING (visitor_id)
    GROUP BY ALL
)
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY views + clicks DESC, visitor_id))::INT
           AS place,
       visitor_id, views, clicks,
       (views + clicks) / sum(views + clicks) OVER (PARTITION BY segment) AS segment_share
FROM totals
WHERE views + clicks > 0
QUALIFY place <= 10
