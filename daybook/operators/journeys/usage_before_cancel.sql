WITH cancellations AS (
    SELECT canceled.email, min(canceled.status_date) AS day
    FROM signup_churn AS canceled
    JOIN signup_churn AS paid
      ON paid.email = canceled.email AND paid.status_date < canceled.status_date
    WHERE canceled.status = 'Canceled' AND paid.status = 'Conversion'
      AND canceled.status_date < DATE '2024-03-31'
    GROUP BY ALL
)
SELECT week::INT AS weeks_before, (SELECT count(*) FROM cancellations) AS cancellers,
       count(DISTINCT email) FILTER (num_events > 0) AS active_emails,
       coalesce(sum(num_events) FILTER (kind = 'page'), 0)::BIGINT AS views,
       coalesce(sum(num_events) FILTER (kind = 'feature'), 0)::BIGINT AS clicks
FROM generate_series(1, 8) AS weeks(week)
LEFT JOIN (SELECT * FROM cancellations JOIN ({{owned_events}}) USING (email))
  ON day - event_day BETWEEN 7 * week - 6 AND 7 * week
GROUP BY week
