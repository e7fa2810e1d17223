WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS buyers
    FROM (SELECT DISTINCT product_code, customer_number FROM sales_order)
    WHERE product_code IS NOT NULL AND customer_number IS NOT NULL
    QUALIFY buyers >= 10
)
SELECT
    a.product_code AS product_code1,
    b.product_code AS product_code2,
    count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM purchases AS a JOIN purchases AS b USING (customer_number)
WHERE a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.buyers, b.buyers
HAVING similarity >= 0.4
