WITH this_load AS (SELECT DATE '2024-03-06' AS load_day),
dim_customer AS (
    WITH stored AS (FROM main.dim_customer),
    members AS (SELECT * EXCLUDE (line_id, status) FROM (${customer_text_load}) WHERE status = 'ok')
    FROM (${merged_customers})
),
dim_product AS (
    WITH stored AS (FROM main.dim_product),
    members AS (SELECT * EXCLUDE (line_id, status) FROM (${product_text_load}) WHERE status = 'ok')
    FROM (${merged_products})
),
sales_order AS (SELECT * EXCLUDE (line_id, status) FROM (${order_text_load}) WHERE status = 'ok')
FROM (${fact_history_backfill})
WHERE order_date = '2024-03-06'
