WITH payers AS (
    SELECT month_start, email,
           bool_or(status_date < month_start AND next_date >= month_start) AS at_opening,
           bool_or(next_date > month_end) AS at_closing,
           bool_or(status_date < month_start) AS paid_before
    FROM ({{month_ends}})
    LEFT JOIN ({{held_statuses}}) ON status = 'Conversion' AND status_date <= month_end
    GROUP BY ALL
)
SELECT month_start,
       count(*) FILTER (at_opening) AS opening,
       count(*) FILTER (at_closing AND NOT at_opening AND NOT paid_before) AS new_payers,
       count(*) FILTER (at_closing AND NOT at_opening AND paid_before) AS returned,
       count(*) FILTER (at_opening AND NOT at_closing) AS lost,
       count(*) FILTER (at_closing) AS closing,
       lost / nullif(opening, 0) AS churn_rate
FROM payers
GROUP BY month_start
