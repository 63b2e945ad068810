SELECT day::DATE AS report_day, day::DATE + 1 AS as_of
FROM generate_series(DATE '2023-07-01', DATE '2024-03-30', INTERVAL 1 DAY) AS days(day)
