WITH contents AS (
    SELECT payload_id, list((key, value) ORDER BY key) AS content
    FROM ({{payload_objects}})
    LEFT JOIN ({{payload_members}}) USING (payload_id)
    GROUP BY payload_id
),
due AS (
    SELECT sender_id,
           unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE
               AS report_day
    FROM payloads
    WHERE sender_id IS NOT NULL
    GROUP BY sender_id
),
days AS (
    SELECT sender_id, report_day, count(payload_id) AS deliveries,
           count(DISTINCT content) AS versions,
           min(sent_at) FILTER (content IS NOT NULL) AS first_readable
    FROM due
    LEFT JOIN payloads USING (sender_id, report_day)
    LEFT JOIN contents USING (payload_id)
    GROUP BY sender_id, report_day
)
SELECT sender_id, min(report_day) AS first_day, max(report_day) AS last_day,
       count(*) FILTER (deliveries = 0) AS missing_days,
       count(*) FILTER (deliveries > 0 AND versions = 0) AS unreadable_days,
       count(*) FILTER (first_readable >= report_day + 2) AS late_days,
       count(*) FILTER (versions > 1) AS restated_days
FROM days
GROUP BY sender_id
