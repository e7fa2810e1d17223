SELECT
    order_number,
    min(line.customer_number) AS customer_number,
    min(order_date) AS ordered_at,
    max(entry_date) AS completed_at,
    count(*) AS line_count,
    count(DISTINCT product_code) AS product_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount,
    count(DISTINCT line.customer_number) > 1 OR count(DISTINCT order_date) > 1 AS is_conflicting
FROM sales_order AS line
GROUP BY order_number
