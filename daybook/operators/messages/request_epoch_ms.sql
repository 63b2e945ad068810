SELECT request_id, epoch_ms(first_day::TIMESTAMP)::VARCHAR AS first_ms, last_day,
       (CASE WHEN last_day < first_day THEN 0 ELSE last_day - first_day + 1 END)::INT AS range_days
FROM ({{request_days}})
