-- The versions of both slowly changing dimensions, under common column names.
SELECT
    'customer' AS dimension, customer_sk AS sk, customer_number AS natural_key,
    customer_name AS name, version, effective_date, expiry_date
FROM dim_customer
UNION ALL
SELECT 'product', product_sk, product_code, '', version, effective_date, expiry_date
FROM dim_product
