SELECT email, signup_date::DATE AS signup_day, min(status_date) AS converted_on,
       min(status_date - signup_date::DATE)::INT AS days_to_convert
FROM trial_signups JOIN signup_churn USING (email)
WHERE status = 'Conversion' AND status_date - signup_date::DATE BETWEEN 0 AND 30
GROUP BY ALL
