WITH active AS (
    SELECT visitor_id, date_trunc('week', event_day)::DATE AS week
    FROM ({{usage_events}})
    WHERE visitor_id IS NOT NULL AND num_events > 0
      AND event_day > DATE '1970-01-01' AND event_day <= DATE '2024-03-31'
),
cohorts AS (
    SELECT visitor_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY visitor_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT visitor_id) AS active_visitors, active_visitors / cohort_size AS retention
FROM active JOIN cohorts USING (visitor_id)
GROUP BY cohort_week, weeks_since, cohort_size
