WITH signups AS (
    SELECT date_trunc('month', signup_date)::DATE AS month_start,
           coalesce(coupon_code, 'No Coupon Code') AS coupon_code, email
    FROM trial_signups
    WHERE signup_date < DATE '2024-03-31'
)
SELECT 'month_coupon' AS level, month_start, coupon_code, count(*) AS signups,
       count(DISTINCT email) AS emails
FROM signups GROUP BY month_start, coupon_code
UNION ALL
SELECT 'month', month_start, NULL, count(*), count(DISTINCT email)
FROM signups GROUP BY month_start
UNION ALL
SELECT 'coupon', NULL, coupon_code, count(*), count(DISTINCT email)
FROM signups GROUP BY coupon_code
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT email) FROM signups
