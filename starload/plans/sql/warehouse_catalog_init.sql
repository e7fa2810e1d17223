WITH dim_date AS (
    SELECT
        (date - DATE '2010-01-01' + 1)::INT AS date_sk,
        date,
        month(date)::TINYINT AS month,
        monthname(date) AS month_name,
        quarter(date)::TINYINT AS quarter,
        year(date)::INT AS year
    FROM (
        SELECT unnest(generate_series(DATE '2010-01-01', DATE '2050-01-01', INTERVAL 1 DAY))::DATE
    ) AS days (date)
),
pairs AS (SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM com_sales_order),
profiles (table_name, column_name, profile) AS (
    SELECT 'customer', * FROM (WITH filled AS (${customer_snapshot_import}) ${column_profile})
    UNION ALL
    SELECT 'product', * FROM (WITH filled AS (${product_snapshot_import}) ${column_profile})
    UNION ALL SELECT 'sales_order', * FROM (WITH filled AS (FROM sales_order) ${column_profile})
    UNION ALL SELECT 'cdc_time', * FROM (WITH filled AS (FROM cdc_time) ${column_profile})
    UNION ALL SELECT 'dim_date', * FROM (WITH filled AS (FROM dim_date) ${column_profile})
    UNION ALL SELECT 'dim_customer', * FROM (WITH filled AS (FROM dim_customer) ${column_profile})
    UNION ALL SELECT 'dim_product', * FROM (WITH filled AS (FROM dim_product) ${column_profile})
    UNION ALL SELECT 'dim_order', * FROM (WITH filled AS (FROM dim_order) ${column_profile})
    UNION ALL SELECT 'fact_sales_order', * FROM (WITH filled AS (${stored_facts}) ${column_profile})
    UNION ALL SELECT 'com_sales_order', * FROM (WITH filled AS (FROM pairs) ${column_profile})
)
SELECT
    table_name,
    column_name,
    profile.data_type,
    table_name LIKE '%_sales_order' AND column_name = 'order_date' AS is_partition,
    table_name LIKE '%_sales_order' AND column_name = 'order_sk'
        OR table_name <> 'dim_date' AND table_name || '_sk' = 'dim_' || column_name
        AS is_bucket_key,
    profile.row_count,
    profile.null_count,
    profile.distinct_count
FROM profiles
