WITH people AS (
    SELECT email AS person FROM trial_signups
    UNION SELECT email FROM signup_churn
    UNION SELECT email FROM coupon_activity
),
used AS ({{owned_events}})
SELECT person AS email,
       (SELECT count(*) FROM trial_signups WHERE email = person) AS signups,
       (SELECT min(signup_date) FROM trial_signups WHERE email = person) AS first_signup,
       (SELECT min(status_date) FROM signup_churn WHERE email = person AND status = 'Conversion')
           AS first_conversion,
       (SELECT max(status_date) FROM signup_churn WHERE email = person AND status = 'Canceled')
           AS last_cancel,
       (SELECT count(DISTINCT coupon_code) FROM coupon_activity
        WHERE email = person AND coupon_code <> 'No Coupon Code') AS coupons,
       (SELECT coalesce(sum(num_events), 0) FROM used
        WHERE email = person AND kind = 'page')::BIGINT AS views,
       (SELECT coalesce(sum(num_events), 0) FROM used
        WHERE email = person AND kind = 'feature')::BIGINT AS clicks,
       (SELECT count(DISTINCT event_day) FROM used WHERE email = person AND num_events > 0)
           AS active_days
FROM people
WHERE person IS NOT NULL
