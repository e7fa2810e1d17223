WITH this_load AS (SELECT DATE '2024-03-01' AS load_day),
customers AS (
    WITH stored AS (SELECT * REPLACE (${version_number} AS version) FROM legacy_dim_customer),
    members AS (
        SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot
        WHERE snapshot_date = '2024-03-01'
    )
    SELECT customer_number, max(version)::INT AS customer_version FROM (${merged_customers})
    WHERE effective_date <= '2024-03-01' AND '2024-03-01' < expiry_date GROUP BY ALL
),
products AS (
    WITH stored AS (SELECT * REPLACE (${version_number} AS version) FROM legacy_dim_product),
    members AS (
        SELECT DISTINCT * EXCLUDE (snapshot_date) FROM product_snapshot
        WHERE snapshot_date = '2024-03-01'
    )
    SELECT product_code, max(version)::INT AS product_version FROM (${merged_products})
    WHERE effective_date <= '2024-03-01' AND '2024-03-01' < expiry_date GROUP BY ALL
)
SELECT
    order_number AS order_sk,
    customer_number AS customer_sk,
    product_code AS product_sk,
    (order_date::DATE - DATE '2010-01-01' + 1)::INT AS order_date_sk,
    order_amount,
    '2024-03-01' AS order_date,
    customer_version,
    product_version
FROM sales_order JOIN customers USING (customer_number) JOIN products USING (product_code)
WHERE sales_order.order_date::DATE = '2024-03-01'
    AND entry_date >= DATE '2024-03-01' AND entry_date < DATE '2050-01-01'
