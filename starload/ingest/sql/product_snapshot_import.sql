SELECT DISTINCT
    product_code,
    regexp_replace(product_name, '[\n\r\x01]', ' ', 'g') AS product_name,
    regexp_replace(product_category, '[\n\r\x01]', ' ', 'g') AS product_category
FROM product_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshot)
