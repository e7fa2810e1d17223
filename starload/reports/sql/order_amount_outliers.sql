WITH priced AS (FROM sales_order WHERE product_code IS NOT NULL AND order_amount > 0),
medians AS (
    SELECT
        product_code,
        list(order_amount ORDER BY order_amount)[(count(*) + 1) // 2] AS median_amount
    FROM priced GROUP BY product_code
)
SELECT priced.*, median_amount
FROM priced JOIN medians USING (product_code)
WHERE order_amount > 50 * median_amount::DECIMAL(28, 2)
