SELECT
    line.* EXCLUDE (order_day, customer_sk, product_sk),
    customer_name, customer_street_address, customer_state, product_name, product_category
FROM (${lines_with_versions}) AS line
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
