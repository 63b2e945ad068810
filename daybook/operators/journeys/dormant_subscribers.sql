SELECT * FROM (
    SELECT email, status_date,
           (SELECT max(event_day) FROM ({{owned_events}})
            WHERE email = held.email AND num_events > 0 AND event_day < DATE '2024-03-31')
               AS last_active,
           (SELECT count(*) FROM ({{visitor_owners}}) WHERE email = held.email) AS visitors
    FROM ({{held_statuses}}) AS held
    WHERE status = 'Conversion' AND next_date > DATE '2024-03-30'
)
WHERE last_active IS NULL OR last_active < DATE '2024-02-29'
