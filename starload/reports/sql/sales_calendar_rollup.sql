SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    year,
    quarter,
    month,
    count(*) AS line_count,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_number) AS customer_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT
        *,
        year(order_day)::INT AS year,
        quarter(order_day)::TINYINT AS quarter,
        month(order_day)::TINYINT AS month
    FROM (${resolved_sales})
)
GROUP BY ROLLUP (year, quarter, month)
