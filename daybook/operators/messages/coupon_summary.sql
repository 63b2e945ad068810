WITH coupons AS (
    SELECT payload_id, active, coalesce(total_trials, 0) AS trials, position,
           lower(coupon_code) = 'no coupon code' AS no_coupon
    FROM ({{payload_coupons}})
    JOIN ({{payload_members}}) USING (payload_id)
    WHERE key = coupon_code || '_coupon_active_subscriptions'
)
SELECT payload_id, report_day, coalesce(sum(active), 0)::BIGINT AS total_active_users,
       coalesce(arg_min(trials, position) FILTER (no_coupon), 0) AS trials_without_coupon,
       coalesce(sum(trials) FILTER (NOT no_coupon), 0)::BIGINT AS trials_with_coupon
FROM ({{payload_objects}})
LEFT JOIN coupons USING (payload_id)
GROUP BY ALL
