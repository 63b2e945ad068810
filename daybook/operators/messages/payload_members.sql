SELECT payload_id, key, value, min(id) OVER (PARTITION BY payload_id, key) AS position,
       CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value::VARCHAR AS BIGINT) END AS whole,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::VARCHAR::DOUBLE END AS number,
       CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS string
FROM ({{payload_objects}}), LATERAL json_each(object)
QUALIFY id = max(id) OVER (PARTITION BY payload_id, key)
