WITH days AS ({{report_days}}),
codes AS (
    SELECT report_day, coupon_code, lower(coupon_code) = 'no coupon code' AS no_coupon,
           count(DISTINCT email) AS users, coalesce(max(total_trials), 0) AS trials
    FROM days
    JOIN coupon_activity ON loaded_at < as_of AND email IS NOT NULL
    JOIN coupon_rates USING (coupon_code)
    GROUP BY ALL
)
SELECT report_day, count(coupon_code) AS coupons,
       coalesce(sum(users), 0)::BIGINT AS total_active_users,
       coalesce(arg_min(trials, coupon_code) FILTER (no_coupon), 0) AS trials_without_coupon,
       coalesce(sum(trials) FILTER (NOT no_coupon), 0)::BIGINT AS trials_with_coupon
FROM days LEFT JOIN codes USING (report_day)
GROUP BY report_day
