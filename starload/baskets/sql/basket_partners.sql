-- Every two products that share a basket, in both directions, with the baskets holding each.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS orders FROM (${basket_items})
)
SELECT
    a.product_code, b.product_code AS partner_code,
    a.orders, b.orders AS partner_orders,
    count(*) AS pair_orders
FROM items AS a JOIN items AS b USING (order_number)
WHERE a.product_code <> b.product_code
GROUP BY ALL
