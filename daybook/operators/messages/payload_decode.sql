SELECT payload_id, report_day, key,
       CASE WHEN key <> 'report_date' AND NOT ends_with(key, '_conversion_rate') THEN whole END
           AS long_value,
       CASE WHEN ends_with(key, '_conversion_rate') THEN number END AS double_value,
       CASE WHEN key = 'report_date' THEN string END AS text_value
FROM ({{payload_objects}})
LEFT JOIN ({{payload_members}}) USING (payload_id)
