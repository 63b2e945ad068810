WITH coupons AS (
    SELECT coupon_code, lower(coupon_code) = 'no coupon code' AS no_coupon,
           max(coupon_active_subscriptions) AS active, coalesce(max(total_trials), 0) AS trials
    FROM ({{coupon_stats}})
    GROUP BY coupon_code
),
snapshot AS ({{kpi_snapshot}})
SELECT DATE '2024-03-30' AS report_day, {{message_text}} AS text
FROM (
    SELECT (SELECT report_date FROM snapshot) AS report_date,
           (SELECT coalesce(total, 0) FROM snapshot) AS total,
           coalesce(sum(active), 0) AS total_active_users,
           coalesce(arg_min(trials, coupon_code) FILTER (no_coupon), 0) AS trials_without_coupon,
           coalesce(sum(trials) FILTER (NOT no_coupon), 0) AS trials_with_coupon
    FROM coupons
)
