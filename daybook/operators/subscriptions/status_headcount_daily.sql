SELECT report_day, status, count(*) AS subscribers,
       count(*) FILTER (status_date = report_day AND status IS DISTINCT FROM previous_status)
           AS entered
FROM ({{report_days}})
JOIN ({{held_statuses}}) ON status_date <= report_day AND report_day < next_date
GROUP BY ALL
