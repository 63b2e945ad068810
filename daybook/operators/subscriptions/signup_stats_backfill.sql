WITH days AS ({{report_days}}),
periods AS (
    SELECT *, 'all' AS period, DATE '-infinity' AS first_day FROM days
    UNION ALL SELECT *, 'last_week', as_of - 7 FROM days
    UNION ALL SELECT *, 'last_month', (as_of - INTERVAL 1 MONTH)::DATE FROM days
)
SELECT report_day, period,
       sum(1 - with_coupon)::BIGINT AS new_signups_without_coupon,
       sum(with_coupon)::BIGINT AS new_signups_with_coupon,
       count(day) AS total_new_signups
FROM periods
LEFT JOIN (
    SELECT signup_date::DATE AS day, loaded_at,
           ((coupon_code <> 'No Coupon Code') IS TRUE)::INT AS with_coupon
    FROM trial_signups
) ON day BETWEEN first_day AND report_day AND loaded_at < as_of
GROUP BY report_day, period
