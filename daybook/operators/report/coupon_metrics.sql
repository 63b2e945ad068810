WITH coupons AS (
    SELECT * FROM ({{coupon_stats}})
    QUALIFY row_number() OVER (
        PARTITION BY coupon_code
        ORDER BY total_trials DESC NULLS LAST, total_conversions DESC NULLS LAST,
                 percent_converted DESC NULLS LAST) = 1
)
SELECT coupon_code || '_coupon_active_subscriptions' AS key,
       coupon_active_subscriptions AS long_value, NULL::DOUBLE AS double_value,
       NULL::VARCHAR AS text_value
FROM coupons
UNION ALL SELECT coupon_code || '_total_trials', total_trials, NULL, NULL FROM coupons
UNION ALL SELECT coupon_code || '_total_conversions', total_conversions, NULL, NULL FROM coupons
UNION ALL SELECT coupon_code || '_conversion_rate', NULL, percent_converted, NULL FROM coupons
