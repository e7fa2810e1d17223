WITH steps AS (
    SELECT
        *,
        lag(effective_date) OVER in_order AS old_date,
        lag(customer_street_address) OVER in_order AS old_address,
        lag(customer_state) OVER in_order AS old_state
    FROM dim_customer
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY effective_date, customer_sk)
)
SELECT
    old_state AS from_state,
    customer_state AS to_state,
    count(*) AS move_count,
    count(DISTINCT customer_number) AS customer_count,
    avg(effective_date - old_date) AS avg_days_before_move
FROM steps
WHERE old_date IS NOT NULL AND old_address IS DISTINCT FROM customer_street_address
GROUP BY ALL
