WITH customers AS (
    SELECT
        customer_number,
        (DATE '2024-03-06' - max(order_day))::INT AS recency_days,
        count(DISTINCT order_number) AS order_count,
        coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
    FROM (${resolved_sales})
    WHERE order_day < DATE '2024-03-06'
    GROUP BY customer_number
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
