SELECT window_start, window_start + 6 AS report_day,
       count(*) FILTER (coupon_code IS NULL OR coupon_code = 'No Coupon Code')
           AS new_signups_without_coupon,
       count(*) FILTER (coupon_code <> 'No Coupon Code') AS new_signups_with_coupon,
       count(*) AS total_new_signups
FROM (
    SELECT coupon_code, signup_date::DATE - unnest(range(7))::INT AS window_start
    FROM trial_signups
)
WHERE window_start IS NOT NULL
GROUP BY window_start
