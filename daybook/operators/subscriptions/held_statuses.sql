SELECT email, status, status_date,
       lead(status_date, 1, DATE '9999-12-31') OVER in_order AS next_date,
       lag(status) OVER in_order AS previous_status
FROM (
    SELECT * FROM signup_churn
    WHERE email IS NOT NULL AND status IS NOT NULL
      AND status_date > DATE '1970-01-01' AND status_date < DATE '2024-03-31'
    QUALIFY row_number() OVER (
        PARTITION BY email, status_date ORDER BY loaded_at DESC, status DESC) = 1
)
WINDOW in_order AS (PARTITION BY email ORDER BY status_date)
