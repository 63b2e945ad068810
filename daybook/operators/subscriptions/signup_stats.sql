SELECT period,
       sum(1 - with_coupon)::BIGINT AS new_signups_without_coupon,
       sum(with_coupon)::BIGINT AS new_signups_with_coupon,
       count(day) AS total_new_signups
FROM (
    VALUES ('all', DATE '-infinity'), ('last_week', DATE '2024-03-24'),
           ('last_month', DATE '2024-02-29')
) AS periods(period, first_day)
LEFT JOIN (
    SELECT signup_date::DATE AS day, ((coupon_code <> 'No Coupon Code') IS TRUE)::INT AS with_coupon
    FROM trial_signups
) ON day BETWEEN first_day AND DATE '2024-03-30'
GROUP BY period
