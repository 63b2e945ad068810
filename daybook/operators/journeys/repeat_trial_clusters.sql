WITH RECURSIVE signups AS (SELECT email, visitor_id FROM trial_signups WHERE email IS NOT NULL),
links AS (
    SELECT DISTINCT a.email AS source, b.email AS target
    FROM signups AS a JOIN signups AS b USING (visitor_id)
),
clusters(email, cluster_email) USING KEY (email) AS (
    SELECT DISTINCT email, email FROM signups
    UNION ALL
    SELECT target, min(changed.cluster_email)
    FROM clusters AS changed
    JOIN links ON source = changed.email
    JOIN recurring.clusters AS known ON known.email = target
    WHERE changed.cluster_email < known.cluster_email
    GROUP BY target
),
sizes AS (
    SELECT cluster_email, count(DISTINCT email) AS cluster_emails,
           count(DISTINCT visitor_id) AS cluster_visitors, count(*) AS cluster_signups
    FROM clusters JOIN signups USING (email)
    GROUP BY cluster_email
)
SELECT * FROM clusters JOIN sizes USING (cluster_email)
