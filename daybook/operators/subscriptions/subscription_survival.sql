WITH records AS (
    SELECT * FROM signup_churn
    WHERE email IS NOT NULL AND status_date > DATE '1970-01-01' AND status_date < DATE '2024-03-31'
),
subscriptions AS (
    SELECT started,
           (SELECT min(status_date) FROM records
            WHERE email = starts.email AND status = 'Canceled' AND status_date >= started) AS ended,
           EXISTS (SELECT 1 FROM trial_signups
                   WHERE email = starts.email AND coupon_code <> 'No Coupon Code') AS with_coupon
    FROM (
        SELECT email, min(status_date) AS started
        FROM records WHERE status = 'Conversion' GROUP BY email
    ) AS starts
),
tenures AS (
    SELECT with_coupon, (coalesce(ended, DATE '2024-03-30') - started)::INT AS tenure_days,
           (sum(count(*)) OVER (PARTITION BY with_coupon ORDER BY tenure_days DESC))::BIGINT
               AS at_risk,
           count(ended) AS canceled, count(*) - count(ended) AS censored
    FROM subscriptions
    GROUP BY with_coupon, tenure_days
)
SELECT *, product(1 - canceled / at_risk) OVER (PARTITION BY with_coupon ORDER BY tenure_days)
              AS survival
FROM tenures
