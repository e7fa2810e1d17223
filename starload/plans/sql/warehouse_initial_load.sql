WITH dim_customer AS (
    SELECT
        row_number() OVER (ORDER BY customer_number) AS customer_sk,
        *,
        DATE '2010-01-01' AS effective_date,
        DATE '2050-01-01' AS expiry_date
    FROM (${latest_customers})
),
dim_product AS (
    SELECT
        row_number() OVER (ORDER BY product_code) AS product_sk,
        *,
        DATE '2010-01-01' AS effective_date,
        DATE '2050-01-01' AS expiry_date
    FROM (SELECT DISTINCT * FROM product_snapshot)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshot)
)
${fact_history_backfill}
