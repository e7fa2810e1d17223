SELECT
    (SELECT coalesce(max(customer_sk), 0) FROM dim_customer)
        + row_number() OVER (ORDER BY customer_number) AS customer_sk,
    customer_number,
    1 AS version,
    min(order_date::DATE) AS effective_date,
    DATE '2050-01-01' AS expiry_date,
    count(*) AS line_count
FROM sales_order ANTI JOIN dim_customer USING (customer_number)
WHERE customer_number IS NOT NULL
    AND order_date >= DATE '2010-01-01' AND order_date < DATE '2050-01-01'
GROUP BY customer_number
