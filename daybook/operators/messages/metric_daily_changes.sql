WITH kept AS (
    SELECT * FROM ({{payload_objects}})
    WHERE sender_id IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sender_id, report_day ORDER BY sent_at DESC, payload_id DESC) = 1
)
SELECT sender_id, report_day, key, whole AS long_value,
       lag(report_day) OVER in_order AS previous_day, whole - lag(whole) OVER in_order AS delta
FROM kept JOIN ({{payload_members}}) USING (payload_id)
WHERE whole IS NOT NULL AND key <> 'report_date' AND NOT ends_with(key, '_conversion_rate')
WINDOW in_order AS (PARTITION BY sender_id, key ORDER BY report_day)
