SELECT status_date, count(*) AS records,
       (status_date BETWEEN '2024-03-24' AND '2024-03-30') IS TRUE AS in_last_week,
       (status_date BETWEEN '2024-02-29' AND '2024-03-30') IS TRUE AS in_last_month,
       (status_date <= '2024-03-30') IS TRUE AS through_yesterday,
       (status_date >= '2024-03-24') IS TRUE AS since_last_week,
       (status_date >= '2024-02-29') IS TRUE AS since_last_month
FROM signup_churn
GROUP BY status_date
