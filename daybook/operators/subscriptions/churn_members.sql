WITH measured AS (
    SELECT 'past_due' AS measure, email, status_date FROM signup_churn
    UNION ALL
    SELECT lower(replace(status, ' ', '_')), email, status_date
    FROM signup_churn
    WHERE status IN ('Conversion', 'Canceled', 'None', 'New Signup')
),
dated AS (
    SELECT 'all' AS period, * FROM measured
    WHERE measure <> 'past_due' OR status_date >= DATE '2024-03-24'
    UNION ALL
    SELECT 'week', * FROM measured WHERE status_date BETWEEN '2024-03-24' AND '2024-03-30'
    UNION ALL
    SELECT 'month', * FROM measured WHERE status_date BETWEEN '2024-02-29' AND '2024-03-30'
)
SELECT measure, period, email, max(status_date) AS last_date
FROM dated
WHERE email IS NOT NULL
GROUP BY ALL
