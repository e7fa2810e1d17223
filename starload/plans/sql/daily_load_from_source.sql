WITH customer_snapshot AS (
    SELECT * REPLACE (
        regexp_replace(customer_street_address, '[\n\r\x01\t]', ' ', 'g') AS customer_street_address
    )
    FROM main.customer_snapshot
),
product_snapshot AS (
    SELECT * REPLACE (
        regexp_replace(product_name, '[\n\r\x01]', ' ', 'g') AS product_name,
        regexp_replace(product_category, '[\n\r\x01]', ' ', 'g') AS product_category
    )
    FROM main.product_snapshot
)
FROM (${daily_warehouse_load})
