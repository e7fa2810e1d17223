SELECT
    (SELECT coalesce(max(product_sk), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_code) AS product_sk,
    product_code,
    1 AS version,
    min(order_date::DATE) AS effective_date,
    DATE '2050-01-01' AS expiry_date,
    count(*) AS line_count
FROM sales_order ANTI JOIN dim_product USING (product_code)
WHERE product_code IS NOT NULL
    AND order_date >= DATE '2010-01-01' AND order_date < DATE '2050-01-01'
GROUP BY product_code
