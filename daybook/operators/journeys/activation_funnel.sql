WITH used AS (
    SELECT * FROM ({{owned_events}}) WHERE num_events > 0 AND event_day < DATE '2024-03-31'
),
signed AS (
    SELECT email AS person, min(signup_date)::DATE AS signup_day
    FROM trial_signups
    WHERE email IS NOT NULL AND signup_date < DATE '2024-03-31'
    GROUP BY email
),
viewing AS (
    SELECT *, (SELECT min(event_day) FROM used
               WHERE email = person AND kind = 'page' AND event_day >= signup_day) AS view_day
    FROM signed
),
clicking AS (
    SELECT *, (SELECT min(event_day) FROM used
               WHERE email = person AND kind = 'feature' AND event_day >= view_day) AS click_day
    FROM viewing
),
converting AS (
    SELECT *, (SELECT min(status_date) FROM signup_churn
               WHERE email = person AND status = 'Conversion'
                 AND status_date BETWEEN click_day AND DATE '2024-03-30') AS conversion_day
    FROM clicking
)
SELECT date_trunc('week', signup_day)::DATE AS week_start, count(*) AS signed_up,
       count(view_day) AS viewed, count(click_day) AS clicked, count(conversion_day) AS converted
FROM converting
GROUP BY ALL
