SELECT '03/30/2024' AS report_date, * EXCLUDE (snapshot_day)
FROM stats_daily
WHERE snapshot_day = (
    SELECT max(snapshot_day) FROM stats_daily WHERE snapshot_day < DATE '2024-03-31')
ORDER BY ALL DESC NULLS LAST
LIMIT 1
