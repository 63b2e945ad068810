WITH dated AS (
    SELECT 'signup_churn' AS table_name, status_date AS business_day, loaded_at FROM signup_churn
    UNION ALL SELECT 'trial_signups', signup_date::DATE, loaded_at FROM trial_signups
    UNION ALL SELECT 'coupon_activity', used_at::DATE, loaded_at FROM coupon_activity
    UNION ALL SELECT 'page_events', event_day, loaded_at FROM page_events
    UNION ALL SELECT 'feature_events', event_day, loaded_at FROM feature_events
)
SELECT table_name, business_day, count(*) AS row_count, count(*) FILTER (delay >= 1) AS late_rows,
       count(*) FILTER (delay >= 7) AS week_late_rows, max(delay) AS max_lag,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag
FROM (SELECT *, (loaded_at::DATE - business_day)::INT AS delay FROM dated)
WHERE business_day IS NOT NULL
GROUP BY table_name, business_day
