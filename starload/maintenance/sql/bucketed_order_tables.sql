SELECT
    order_sk,
    effective_date,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM dim_order JOIN sales_order AS line ON line.order_number = order_sk
GROUP BY ALL
