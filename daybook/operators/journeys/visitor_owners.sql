SELECT visitor_id, first(email ORDER BY signup_date, email) AS email
FROM trial_signups
WHERE visitor_id IS NOT NULL AND email IS NOT NULL AND signup_date IS NOT NULL
GROUP BY visitor_id
