SELECT
    date_trunc('hour', order_date) AS order_hour,
    product_category,
    count(*) AS line_count,
    count(*) FILTER (entry_date > order_date + INTERVAL 24 HOUR) AS late_lines,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (${lines_with_versions}) LEFT JOIN dim_product USING (product_sk)
WHERE order_date IS NOT NULL
GROUP BY ALL
