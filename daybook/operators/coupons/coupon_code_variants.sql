WITH spelled AS (
    SELECT coupon_code, lower(trim(coupon_code, E' \t\r\n')) AS folded_code, count(*) AS uses
    FROM (SELECT coupon_code FROM coupon_activity UNION ALL SELECT coupon_code FROM trial_signups)
    WHERE coupon_code IS NOT NULL
    GROUP BY coupon_code
)
SELECT coupon_code, folded_code,
       first(coupon_code) OVER (PARTITION BY folded_code ORDER BY uses DESC, coupon_code)
           AS usual_code,
       uses, count(*) OVER (PARTITION BY folded_code) AS spellings
FROM spelled
QUALIFY spellings > 1
