WITH unwrapped AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'VARCHAR'
                THEN try_cast(payload AS JSON) ->> '$' ELSE payload END AS document
    FROM payloads
)
SELECT payload_id, sender_id, report_day, sent_at, try_cast(document AS JSON) AS object
FROM unwrapped
WHERE json_type(object) = 'OBJECT'
