WITH weekly AS (
    SELECT date_trunc('week', signup_date)::DATE AS week_start, coupon_code, count(*) AS signups
    FROM trial_signups
    WHERE signup_date < DATE '2024-03-31' AND coupon_code <> 'No Coupon Code'
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY signups DESC, coupon_code))::INT
           AS place,
       coupon_code, signups, signups / sum(signups) OVER (PARTITION BY week_start) AS week_share
FROM weekly
QUALIFY place <= 5
