WITH headers AS (
    SELECT payload_id, report_day,
           coalesce(max(string) FILTER (key = 'report_date'), '') AS report_date,
           coalesce(max(whole) FILTER (key = 'total'), 0) AS total
    FROM payloads LEFT JOIN ({{payload_members}}) USING (payload_id)
    GROUP BY ALL
)
SELECT payload_id, headers.report_day,
       CASE WHEN total_active_users IS NULL THEN 'failed' ELSE 'ready' END AS status,
       {{message_text}} AS text
FROM headers LEFT JOIN ({{coupon_summary}}) USING (payload_id)
