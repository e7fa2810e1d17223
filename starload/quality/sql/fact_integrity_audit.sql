WITH facts AS (${stored_facts}),
keyed AS (
    SELECT 'customer' AS dimension, order_date, order_amount, effective_date, expiry_date
    FROM facts LEFT JOIN dim_customer USING (customer_sk)
    UNION ALL
    SELECT 'product', order_date, order_amount, effective_date, expiry_date
    FROM facts LEFT JOIN dim_product USING (product_sk)
    UNION ALL
    SELECT 'order', order_date, order_amount, effective_date, expiry_date
    FROM facts LEFT JOIN dim_order USING (order_sk)
)
SELECT
    order_date,
    dimension,
    if(expiry_date IS NULL, 'missing', 'not_valid') AS problem,
    count(*) AS fact_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM keyed
WHERE (effective_date <= order_date::DATE AND order_date::DATE < expiry_date) IS NOT TRUE
GROUP BY ALL
