SELECT * FROM ({{usage_events}}) WHERE event_day BETWEEN '2024-02-12' AND '2024-03-31'
