SELECT kind, visitor_id, count(*) AS estimate,
       (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS table_rows
FROM ({{usage_events}})
WHERE visitor_id IS NOT NULL
GROUP BY kind, visitor_id
QUALIFY estimate * 500 >= table_rows
