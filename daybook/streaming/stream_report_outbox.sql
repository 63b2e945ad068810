SELECT sender_id, delivered.report_day, payload_id, count(*) OVER same_report AS versions, text
FROM ({{payload_objects}}) AS delivered
JOIN ({{report_outbox}}) USING (payload_id)
WHERE sender_id IS NOT NULL AND delivered.report_day IS NOT NULL
WINDOW same_report AS (PARTITION BY sender_id, delivered.report_day)
QUALIFY row_number() OVER (same_report ORDER BY sent_at DESC, payload_id DESC) = 1
