WITH facts AS (${daily_warehouse_load})
SELECT
    'dim_customer' AS table_name,
    count(*) AS row_count,
    count(*) FILTER (expiry_date = DATE '2050-01-01') AS open_rows,
    max(customer_sk) AS max_key,
    NULL::DECIMAL(28, 2) AS amount
FROM (${customer_dimension_load})
UNION ALL
SELECT
    'dim_product', count(*), count(*) FILTER (expiry_date = DATE '2050-01-01'),
    max(product_sk), NULL
FROM (${product_dimension_load})
UNION ALL
SELECT 'dim_order', count(*), count(*) FILTER (expiry_date = DATE '2050-01-01'), max(order_sk), NULL
FROM (${order_dimension_load})
UNION ALL
SELECT 'fact_sales_order', count(*), NULL, NULL, coalesce(sum(order_amount), 0)::DECIMAL(28, 2)
FROM facts
UNION ALL
SELECT
    'com_sales_order', count(*), NULL, NULL,
    (coalesce(sum(amount1), 0) + coalesce(sum(amount2), 0))::DECIMAL(28, 2)
FROM (${pairs_of_facts})
