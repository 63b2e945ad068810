SELECT email,
       EXISTS (SELECT 1 FROM signup_churn
               WHERE email = held.email AND status = 'Canceled'
                 AND status_date BETWEEN '2024-03-01' AND '2024-03-30') AS canceled
FROM ({{held_statuses}}) AS held
WHERE status = 'Conversion' AND status_date <= '2024-02-29' AND next_date > '2024-02-29'
