-- The bought-together rows of the relation `facts`, which the enclosing statement defines.
SELECT
    a.order_date_sk AS date_sk,
    a.customer_sk,
    a.order_sk,
    a.product_sk AS product_sk1,
    a.order_amount AS amount1,
    b.product_sk AS product_sk2,
    b.order_amount AS amount2,
    a.order_date
FROM facts AS a
JOIN facts AS b
    ON a.order_sk = b.order_sk AND a.order_date = b.order_date AND a.product_sk < b.product_sk
