WITH dim_customer AS (${customer_dimension_load}),
dim_product AS (${product_dimension_load})
FROM (${fact_history_backfill})
WHERE order_date = '2024-03-01'
