SELECT DISTINCT request_id, kind, segment_id, target_id,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND NOT starts_with(start_date, '0000')
            THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS first_day,
       CASE WHEN regexp_full_match(last_ms, '[0-9]{1,13}')
            THEN epoch_ms(last_ms::BIGINT)::DATE END AS last_day
FROM responses
