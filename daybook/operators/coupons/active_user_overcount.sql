WITH reported AS (
    SELECT DISTINCT coupon_code, email
    FROM coupon_activity SEMI JOIN coupon_rates USING (coupon_code)
    WHERE email IS NOT NULL
)
SELECT count(*) AS reported_total, count(DISTINCT email) AS reported_emails,
       (SELECT count(*) FROM (SELECT 1 FROM reported GROUP BY email HAVING count(*) > 1))
           AS multi_coupon_emails,
       count(DISTINCT lower(trim(email, ' '))) AS reported_people,
       (SELECT count(DISTINCT email) FROM coupon_activity ANTI JOIN reported USING (email))
           AS missed_emails
FROM reported
