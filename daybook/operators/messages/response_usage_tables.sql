WITH calls AS (
    SELECT run_id, kind, segment_id, target_id, arg_max_null(total, request_id) AS answer
    FROM responses JOIN ({{response_totals}}) USING (request_id)
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT run_id) FROM responses WHERE run_id IS NOT NULL))
                  AS run_id
    FROM ({{report_cells}})
),
totals AS (
    SELECT run_id, segment, kind, label,
           CASE WHEN count(*) FILTER (needed AND answer IS NULL) = 0
                THEN coalesce(sum(answer), 0)::BIGINT END AS total
    FROM cells
    LEFT JOIN (SELECT *, true AS needed FROM ({{listed_ids}})) USING (kind, label)
    LEFT JOIN calls USING (run_id, kind, segment_id, target_id)
    GROUP BY run_id, segment, kind, label
)
SELECT *, run_id NOT IN (SELECT run_id FROM totals WHERE total IS NULL) AS run_complete FROM totals
