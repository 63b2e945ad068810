WITH uses AS (
    SELECT visitor_id, event_day, feature_id, count(*) OVER (PARTITION BY feature_id) AS visits
    FROM feature_events
    WHERE visitor_id IS NOT NULL AND event_day IS NOT NULL AND feature_id IS NOT NULL
      AND num_events > 0
    GROUP BY visitor_id, event_day, feature_id
)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, a.visits AS visits_a,
       b.visits AS visits_b, count(*) AS shared_visits,
       count(*) * (SELECT count(DISTINCT (visitor_id, event_day)) FROM uses) / (a.visits * b.visits)
           AS lift
FROM uses AS a JOIN uses AS b USING (visitor_id, event_day)
WHERE a.feature_id < b.feature_id
GROUP BY a.feature_id, b.feature_id, a.visits, b.visits
