SELECT coupon_code, count(*) AS coupon_active_subscriptions
FROM (SELECT DISTINCT coupon_code, email FROM coupon_activity WHERE email IS NOT NULL)
GROUP BY ALL
