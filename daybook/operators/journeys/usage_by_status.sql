SELECT date_trunc('month', event_day)::DATE AS month_start,
       coalesce(held.status, 'unknown') AS status,
       coalesce(sum(num_events) FILTER (kind = 'page'), 0)::BIGINT AS views,
       coalesce(sum(num_events) FILTER (kind = 'feature'), 0)::BIGINT AS clicks,
       count(DISTINCT visitor_id) AS visitors
FROM ({{owned_events}}) AS used
LEFT JOIN ({{held_statuses}}) AS held
  ON held.email = used.email AND status_date <= event_day AND event_day < next_date
WHERE event_day < DATE '2024-03-31'
GROUP BY 1, 2
