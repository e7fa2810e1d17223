WITH this_load AS (SELECT DATE '2024-03-01' AS load_day),
stored AS (FROM main.dim_product),
members AS (
    SELECT DISTINCT * EXCLUDE (snapshot_date) FROM product_snapshot
    WHERE snapshot_date = (FROM this_load)
)
FROM (${merged_products})
