WITH trials AS (SELECT email, min(signup_date)::DATE AS signup_day FROM trial_signups GROUP BY ALL)
SELECT email, signup_day,
       CASE WHEN signup_day < '2024-01-01' THEN 'train'
            WHEN signup_day < '2024-03-01' THEN 'test'
            ELSE 'open' END AS split,
       CASE WHEN split <> 'open' THEN EXISTS (
           SELECT 1 FROM signup_churn
           WHERE email = trials.email AND status = 'Conversion'
             AND status_date BETWEEN signup_day AND signup_day + 30) END AS converted
FROM trials
WHERE email IS NOT NULL AND signup_day <= '2024-03-24'
