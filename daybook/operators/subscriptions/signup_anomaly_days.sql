WITH series AS (
    SELECT report_day AS signup_day, with_coupon, count(signup_date) AS signups
    FROM (SELECT report_day, unnest([false, true]) AS with_coupon FROM ({{report_days}}))
    LEFT JOIN trial_signups
      ON signup_date::DATE = report_day
     AND ((coupon_code <> 'No Coupon Code') IS TRUE) = with_coupon
    GROUP BY ALL
),
compared AS (
    SELECT day.signup_day, day.with_coupon, day.signups, avg(past.signups) AS usual,
           stddev_samp(past.signups) AS spread,
           CASE WHEN min(past.signups) < max(past.signups)
                THEN (day.signups - usual) / spread END AS z_score
    FROM series AS day
    JOIN series AS past
      ON past.with_coupon = day.with_coupon AND day.signup_day - past.signup_day BETWEEN 1 AND 28
    WHERE day.signup_day >= DATE '2023-07-29'
    GROUP BY day.signup_day, day.with_coupon, day.signups
)
SELECT *, (abs(z_score) > 3) IS TRUE AS unusual FROM compared
