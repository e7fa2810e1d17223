WITH loads AS (
    SELECT row_number() OVER (ORDER BY snapshot_date) AS step, snapshot_date AS load_day
    FROM customer_snapshot GROUP BY snapshot_date
)
FROM (${customers_after_loads})
