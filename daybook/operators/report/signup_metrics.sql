SELECT period || '_' || name AS key, long_value, NULL::DOUBLE AS double_value,
       NULL::VARCHAR AS text_value
FROM ({{signup_stats}})
UNPIVOT INCLUDE NULLS (long_value FOR name IN (COLUMNS(* EXCLUDE (period))))
