WITH sales AS (FROM (${resolved_sales}) WHERE product_category IS NOT NULL),
series AS (
    SELECT
        product_category,
        unnest(
            (SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM sales)
        )::DATE AS order_day
    FROM (SELECT DISTINCT product_category FROM sales)
),
totals AS (
    SELECT product_category, order_day, coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
    FROM series LEFT JOIN sales USING (product_category, order_day)
    GROUP BY ALL
)
SELECT
    *,
    sum(amount) OVER (
        PARTITION BY product_category ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING
    )::DECIMAL(28, 2) AS amount_7d,
    sum(amount) OVER (
        PARTITION BY product_category, date_trunc('month', order_day) ORDER BY order_day
    )::DECIMAL(28, 2) AS month_to_date
FROM totals
