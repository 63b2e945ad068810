WITH snapshot AS ({{kpi_snapshot}}),
churn AS ({{churn_stats}})
SELECT DATE '2024-03-30' AS report_day, *
FROM (
    SELECT * FROM ({{coupon_metrics}})
    UNION ALL SELECT * FROM ({{signup_metrics}})
    UNION ALL SELECT 'report_date', NULL, NULL, report_date FROM snapshot
    UNION ALL
    SELECT name, figure, NULL, NULL
    FROM snapshot UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(* EXCLUDE (report_date))))
    UNION ALL SELECT name, figure, NULL, NULL FROM churn UNPIVOT (figure FOR name IN (COLUMNS(*)))
)
