SELECT min(report_day) AS month_start, max(report_day) AS month_end
FROM ({{report_days}})
GROUP BY date_trunc('month', report_day)
