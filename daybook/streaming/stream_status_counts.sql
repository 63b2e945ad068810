SELECT status_date, status, count(DISTINCT email) AS emails
FROM signup_churn
WHERE email IS NOT NULL AND status IS NOT NULL AND status_date IS NOT NULL
GROUP BY ALL
