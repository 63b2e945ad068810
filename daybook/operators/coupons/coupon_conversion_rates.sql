WITH trials AS (
    SELECT coalesce(coupon_code, 'No Coupon Code') AS coupon_code, email,
           min(signup_date)::DATE AS started
    FROM trial_signups
    WHERE email IS NOT NULL AND signup_date < DATE '2024-03-31'
    GROUP BY ALL
),
outcomes AS (
    SELECT coupon_code,
           (SELECT min(status_date) FROM signup_churn
            WHERE email = trials.email AND status = 'Conversion'
              AND status_date BETWEEN started AND DATE '2024-03-30') - started AS days
    FROM trials
)
SELECT coupon_code, count(*) AS total_trials, count(days) AS total_conversions,
       round(100000 * total_conversions // total_trials * 0.001, 2)::DECIMAL(5, 2)
           AS percent_converted,
       median(days) AS median_days
FROM outcomes
GROUP BY coupon_code
