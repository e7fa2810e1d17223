SELECT
    year(day)::INT AS year,
    quarter(day)::TINYINT AS quarter,
    month(day)::TINYINT AS month,
    monthname(day) AS month_name,
    customer_state,
    customer_city,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, DATE '2010-01-01' + order_date_sk - 1 AS day FROM fact_sales_order)
JOIN dim_customer USING (customer_sk)
WHERE day BETWEEN '2010-01-01' AND '2050-01-01'
GROUP BY ALL
