WITH replies AS (
    SELECT DISTINCT request_id, http_status, kind, try_cast(body AS JSON) AS document,
           json_extract(document, '$.results') AS results,
           json_extract(results, '$[0]') AS first_result,
           json_extract(first_result, CASE kind WHEN 'page' THEN '$.views' ELSE '$.clicks' END)
               AS figure,
           CASE WHEN json_type(figure) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(figure::VARCHAR AS BIGINT) END AS whole
    FROM responses
)
SELECT request_id,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN kind IN ('page', 'feature') AND json_type(document) = 'OBJECT'
             AND coalesce(json_type(results), 'NULL') IN ('NULL', 'ARRAY')
             AND coalesce(json_type(first_result), 'NULL') IN ('NULL', 'OBJECT')
             AND (coalesce(json_type(figure), 'NULL') = 'NULL' OR whole IS NOT NULL) THEN 'ok'
            ELSE 'malformed' END AS outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(whole, 0) END AS total
FROM replies
