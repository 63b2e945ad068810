WITH records AS (
    SELECT email, status,
           status_date >= DATE '2024-03-24' AS recent,
           status_date BETWEEN '2024-03-24' AND '2024-03-30' AS in_week,
           status_date BETWEEN '2024-02-29' AND '2024-03-30' AS in_month
    FROM signup_churn
)
SELECT
    count(DISTINCT email) FILTER (status = 'Conversion') AS churn_conversion_all,
    count(DISTINCT email) FILTER (status = 'Canceled') AS churn_canceled_all,
    count(DISTINCT email) FILTER (status = 'None') AS churn_none_all,
    count(DISTINCT email) FILTER (status = 'New Signup') AS churn_new_signup_all,
    count(DISTINCT email) FILTER (recent) AS churn_past_due_all,
    count(DISTINCT email) FILTER (status = 'Conversion' AND in_week) AS churn_conversion_week,
    count(DISTINCT email) FILTER (status = 'Canceled' AND in_week) AS churn_canceled_week,
    count(DISTINCT email) FILTER (status = 'None' AND in_week) AS churn_none_week,
    count(DISTINCT email) FILTER (status = 'New Signup' AND in_week) AS churn_new_signup_week,
    count(DISTINCT email) FILTER (in_week) AS churn_past_due_week,
    count(DISTINCT email) FILTER (status = 'Conversion' AND in_month) AS churn_conversion_month,
    count(DISTINCT email) FILTER (status = 'Canceled' AND in_month) AS churn_canceled_month,
    count(DISTINCT email) FILTER (status = 'None' AND in_month) AS churn_none_month,
    count(DISTINCT email) FILTER (status = 'New Signup' AND in_month) AS churn_new_signup_month,
    count(DISTINCT email) FILTER (in_month) AS churn_past_due_month
FROM records
