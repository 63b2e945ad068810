WITH conversions AS (
    SELECT email, min(status_date) AS converted_on
    FROM signup_churn
    WHERE email IS NOT NULL AND status = 'Conversion'
      AND status_date > DATE '1970-01-01' AND status_date < DATE '2024-03-31'
    GROUP BY email
)
SELECT conversions.email, converted_on,
       first(coupon_code ORDER BY used_at DESC, coupon_code) AS coupon_code,
       max(used_at) AS used_at, count(DISTINCT coupon_code) AS codes_tried
FROM conversions
LEFT JOIN coupon_activity
  ON coupon_activity.email = conversions.email AND coupon_code <> 'No Coupon Code'
 AND used_at::DATE <= converted_on
GROUP BY conversions.email, converted_on
