WITH uses AS (
    SELECT coupon_code, email, count(*) OVER (PARTITION BY coupon_code) AS users
    FROM coupon_activity
    WHERE email IS NOT NULL AND coupon_code <> 'No Coupon Code'
    GROUP BY coupon_code, email
)
SELECT a.coupon_code AS code_a, b.coupon_code AS code_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM uses AS a
JOIN uses AS b ON a.email = b.email AND a.coupon_code < b.coupon_code
GROUP BY a.coupon_code, b.coupon_code, a.users, b.users
