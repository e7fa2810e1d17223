WITH products AS (
    SELECT
        order_month, product_category, product_code,
        count(*) AS line_count,
        coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
    FROM (${resolved_sales})
    WHERE product_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month,
    product_category,
    row_number() OVER (
        PARTITION BY order_month, product_category ORDER BY amount DESC, product_code
    )::INT AS sales_rank,
    product_code,
    line_count,
    amount
FROM products
QUALIFY sales_rank <= 10
