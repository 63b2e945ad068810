WITH codes AS (
    SELECT coupon_code AS code FROM coupon_activity
    UNION SELECT coupon_code FROM coupon_rates
    UNION SELECT coupon_code FROM trial_signups
),
figures AS (
    SELECT code AS coupon_code,
           (SELECT count(DISTINCT email) FROM coupon_activity WHERE coupon_code = code) AS users,
           (SELECT count(*) FROM trial_signups WHERE coupon_code = code) AS signups,
           (SELECT count(*) FROM coupon_rates WHERE coupon_code = code) AS rate_rows,
           (SELECT count(*) FROM coupon_rates
            WHERE coupon_code = code AND total_trials > 0
              AND abs((percent_converted * 100)::HUGEINT * total_trials
                      - 10000::HUGEINT * total_conversions) > total_trials) AS bad_rate_rows
    FROM codes
    WHERE code IS NOT NULL
)
SELECT *, CASE WHEN rate_rows = 0 THEN 'no_rate'
               WHEN users = 0 THEN 'no_users'
               WHEN rate_rows > 1 THEN 'several_rates'
               WHEN bad_rate_rows > 0 THEN 'bad_rate'
               ELSE 'ok' END AS finding
FROM figures
