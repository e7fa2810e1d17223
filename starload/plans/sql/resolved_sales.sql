-- The staged lines that make a fact, with their versions' keys and attributes.
SELECT line.*, date_trunc('month', order_day)::DATE AS order_month, customer_state, product_category
FROM (${lines_with_versions}) AS line
JOIN dim_customer USING (customer_sk)
JOIN dim_product USING (product_sk)
WHERE DATE '2010-01-01' <= order_day AND order_day <= entry_date AND entry_date < DATE '2050-01-01'
