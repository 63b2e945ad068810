WITH cells AS (
    SELECT 'stats_daily' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stats_daily)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'signup_churn' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM signup_churn)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coupon_activity' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coupon_activity)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coupon_rates' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coupon_rates)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trial_signups' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trial_signups)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(content) AS null_count, count(DISTINCT content) AS distinct_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'stats_daily', 'signup_churn', 'coupon_activity', 'coupon_rates', 'trial_signups')
GROUP BY table_name, column_name
