SELECT
    new.product_code,
    new.version,
    old.product_sk,
    CASE
        WHEN new.product_code NOT IN (SELECT product_code FROM dim_product) THEN 'add_member'
        WHEN old.product_sk IS NULL THEN 'add_version'
        WHEN new.product_code IN (
            SELECT product_code FROM product_snapshot WHERE snapshot_date = '2024-03-01'
        ) THEN 'expire_changed'
        ELSE 'expire_deleted'
    END AS action
FROM (${product_dimension_load}) AS new
LEFT JOIN dim_product AS old ON old.product_sk = new.product_sk
WHERE old.expiry_date IS DISTINCT FROM new.expiry_date
