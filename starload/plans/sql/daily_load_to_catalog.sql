SELECT
    order_sk AS order_number,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (${daily_warehouse_load})
GROUP BY order_sk
