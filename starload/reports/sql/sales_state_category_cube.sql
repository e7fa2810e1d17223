SELECT
    grouping(customer_state, product_category, order_month)::INT AS rolled_up,
    customer_state,
    product_category,
    order_month,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (${resolved_sales})
GROUP BY CUBE (customer_state, product_category, order_month)
HAVING count(*) > 0
