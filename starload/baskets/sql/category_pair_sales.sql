WITH sales AS (FROM (${resolved_sales}) WHERE product_category IS NOT NULL)
SELECT
    a.order_month,
    least(a.product_category, b.product_category) AS category1,
    greatest(a.product_category, b.product_category) AS category2,
    count(*) AS pair_count,
    count(DISTINCT order_number) AS order_count,
    (coalesce(sum(a.order_amount), 0) + coalesce(sum(b.order_amount), 0))::DECIMAL(28, 2) AS amount
FROM sales AS a JOIN sales AS b USING (order_number, order_day)
WHERE a.product_code < b.product_code
GROUP BY ALL
