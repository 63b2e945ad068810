WITH cohorts AS (
    SELECT email, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM trial_signups
    WHERE email IS NOT NULL AND signup_date < DATE '2024-03-31'
    GROUP BY email
),
followed AS (
    SELECT *, least(last_day(cohort_month + to_months(months_since)), DATE '2024-03-30') AS day
    FROM (
        SELECT *,
               unnest(generate_series(0, datediff('month', cohort_month, DATE '2024-03-01')))::INT
                   AS months_since
        FROM cohorts
    )
)
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (status = 'Conversion') AS paying, paying / cohort_size AS paying_share
FROM followed
LEFT JOIN ({{held_statuses}}) AS held
  ON held.email = followed.email AND status_date <= day AND day < next_date
GROUP BY cohort_month, months_since
