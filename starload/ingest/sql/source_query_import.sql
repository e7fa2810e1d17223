SELECT
    line.*,
    replace(product_name, chr(9), ' ') AS product_name,
    replace(product_category, chr(9), ' ') AS product_category
FROM sales_order AS line
LEFT JOIN (${product_snapshot_import}) AS product ON product.product_code = line.product_code
