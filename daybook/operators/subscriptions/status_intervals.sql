WITH numbered AS (
    SELECT *, count_if(status IS DISTINCT FROM previous_status)
                  OVER (PARTITION BY email ORDER BY status_date) AS run
    FROM ({{held_statuses}})
)
SELECT email, status, min(status_date) AS valid_from,
       nullif(max(next_date), DATE '9999-12-31') AS valid_to, count(*) AS records
FROM numbered
GROUP BY email, status, run
