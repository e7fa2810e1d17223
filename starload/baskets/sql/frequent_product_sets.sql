WITH RECURSIVE items AS (${basket_items}),
occurrences AS (
    SELECT order_number, [product_code] AS products FROM items
    UNION ALL
    SELECT order_number, list_append(products, product_code)
    FROM occurrences JOIN items USING (order_number)
    WHERE product_code > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY products, product_code) >= 10
)
SELECT
    products[1] AS product1,
    products[2] AS product2,
    products[3] AS product3,
    products[4] AS product4,
    len(products)::INT AS set_size,
    count(*) AS order_count
FROM occurrences
WHERE len(products) > 1
GROUP BY products
