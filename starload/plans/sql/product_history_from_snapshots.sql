WITH sightings AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_date) AS place FROM product_snapshot
),
runs AS (
    SELECT
        product_code, product_name, product_category,
        min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY product_code, product_name, product_category ORDER BY place
        ) AS run
        FROM sightings
    )
    GROUP BY product_code, product_name, product_category, run
)
SELECT
    row_number() OVER (ORDER BY first_seen, product_code) AS product_sk,
    product_code,
    product_name,
    product_category,
    row_number() OVER (PARTITION BY product_code ORDER BY first_seen)::INT AS version,
    first_seen AS effective_date,
    coalesce(
        (SELECT min(snapshot_date) FROM sightings WHERE snapshot_date > last_seen),
        DATE '2050-01-01'
    ) AS expiry_date
FROM runs
