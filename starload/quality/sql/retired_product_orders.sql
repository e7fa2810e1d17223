WITH retired AS (
    SELECT product_code, product_name, expiry_date AS retired_on
    FROM dim_product
    WHERE product_code NOT IN (
        SELECT product_code FROM dim_product WHERE expiry_date = DATE '2050-01-01'
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_code ORDER BY expiry_date DESC, product_sk DESC
    ) = 1
)
SELECT
    retired.*,
    count(order_number) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM retired
LEFT JOIN sales_order AS line
    ON line.product_code = retired.product_code AND order_date::DATE >= retired_on
GROUP BY ALL
