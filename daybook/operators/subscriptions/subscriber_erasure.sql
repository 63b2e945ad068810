WITH last_records AS (
    FROM signup_churn
    WHERE email IS NOT NULL
    QUALIFY status_date = max(status_date) OVER (PARTITION BY email)
), emails AS (
    SELECT email FROM last_records
    WHERE status_date > DATE '1970-01-01' AND status_date < DATE '2024-01-01'
    GROUP BY email
    HAVING count(*) = count(*) FILTER (status IN ('Canceled', 'None'))
    EXCEPT
    SELECT email FROM trial_signups WHERE signup_date >= DATE '2024-01-01'
), visitors AS (
    SELECT visitor_id FROM trial_signups
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
    HAVING count(*) = count(*) FILTER (email IN (FROM emails))
), marked (table_name, id, erased) AS (
    SELECT 'signup_churn', email, email IN (FROM emails) FROM signup_churn
    UNION ALL SELECT 'trial_signups', email, email IN (FROM emails) FROM trial_signups
    UNION ALL SELECT 'coupon_activity', email, email IN (FROM emails) FROM coupon_activity
    UNION ALL
    SELECT 'page_events', visitor_id::VARCHAR, visitor_id IN (FROM visitors) FROM page_events
    UNION ALL
    SELECT 'feature_events', visitor_id::VARCHAR, visitor_id IN (FROM visitors) FROM feature_events
    UNION ALL
    SELECT 'segment_members', visitor_id::VARCHAR, visitor_id IN (FROM visitors) FROM segment_members
)
SELECT table_name,
       count(marked.table_name) FILTER (erased IS NOT TRUE) AS rows_kept,
       count(*) FILTER (erased) AS rows_erased,
       count(DISTINCT id) FILTER (erased) AS ids_erased
FROM unnest(['signup_churn', 'trial_signups', 'coupon_activity',
             'page_events', 'feature_events', 'segment_members']) AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
