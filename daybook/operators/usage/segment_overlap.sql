WITH segments AS (
    SELECT segment_id, list(DISTINCT visitor_id) AS visitors
    FROM segment_members
    WHERE visitor_id IS NOT NULL
    GROUP BY segment_id
),
pairs AS (
    SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, len(a.visitors) AS members_a,
           len(b.visitors) AS members_b, list_intersect(a.visitors, b.visitors) AS shared
    FROM segments AS a JOIN segments AS b ON a.segment_id < b.segment_id
),
viewed AS (
    SELECT segment_a, segment_b, sum(num_events) AS total
    FROM (SELECT segment_a, segment_b, unnest(shared) AS visitor_id FROM pairs)
    JOIN ({{reported_events}}) USING (visitor_id)
    WHERE kind = 'page'
    GROUP BY ALL
)
SELECT segment_a, segment_b, members_a, members_b, len(shared) AS shared_members,
       shared_members / (members_a + members_b - shared_members) AS jaccard,
       coalesce(total, 0)::BIGINT AS shared_views
FROM pairs LEFT JOIN viewed USING (segment_a, segment_b)
