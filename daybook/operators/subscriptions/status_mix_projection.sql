WITH RECURSIVE states AS (
    SELECT unnest(['New Signup', 'Conversion', 'Past Due', 'Canceled', 'None', 'other']) AS state
),
held AS (
    SELECT email, month_start, month_end, coalesce(states.state, 'other') AS state
    FROM ({{month_ends}})
    JOIN ({{held_statuses}}) ON status_date <= month_end AND month_end < next_date
    LEFT JOIN states ON states.state = status
),
moves AS (
    SELECT earlier.state, later.state AS destination,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.state) AS share
    FROM held AS earlier
    JOIN held AS later ON later.email = earlier.email AND later.month_start = earlier.month_end + 1
    WHERE later.month_end <= DATE '2024-02-29'
    GROUP BY earlier.state, later.state
),
projected AS (
    SELECT 0 AS months_ahead, states.state, count(email)::DOUBLE AS subscribers
    FROM states
    LEFT JOIN held ON held.state = states.state AND month_end = DATE '2024-03-30'
    GROUP BY states.state
    UNION ALL
    SELECT months_ahead + 1, flow.state, sum(flow.subscribers)
    FROM (
        SELECT months_ahead, unnest([
            {state: state, subscribers: 0},
            {state: coalesce(destination, state), subscribers: subscribers * coalesce(share, 1)}
        ]) AS flow
        FROM projected LEFT JOIN moves USING (state)
        WHERE months_ahead < 12
    )
    GROUP BY months_ahead, flow.state
)
SELECT * FROM projected
