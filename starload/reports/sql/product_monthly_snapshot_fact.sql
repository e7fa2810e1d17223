WITH sales AS (${resolved_sales}),
months AS (
    SELECT
        product_code,
        unnest(generate_series(
            min(order_month), (SELECT max(order_month) FROM sales), INTERVAL 1 MONTH
        ))::DATE AS order_month
    FROM sales
    GROUP BY product_code
),
totals AS (
    SELECT
        product_code,
        order_month,
        count(DISTINCT order_number) AS order_count,
        coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
    FROM months LEFT JOIN sales USING (product_code, order_month)
    GROUP BY ALL
)
SELECT
    *,
    sum(amount) OVER (PARTITION BY product_code ORDER BY order_month)::DECIMAL(28, 2)
        AS cumulative_amount
FROM totals
