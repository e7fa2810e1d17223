SELECT
    sales.product_category AS category_then,
    latest.product_category AS category_now,
    count(DISTINCT product_code) AS product_count,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (${resolved_sales}) AS sales JOIN (${latest_products}) AS latest USING (product_code)
GROUP BY ALL
