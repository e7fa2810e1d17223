WITH cells AS (
    SELECT snapshot_date, column_name, value FROM customer_snapshot
    UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (customer_name, customer_street_address, customer_city, customer_state)
    )
    UNION ALL
    SELECT snapshot_date, column_name, value FROM product_snapshot
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_name, product_category))
)
SELECT
    snapshot_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    count(*) FILTER (regexp_matches(value, '[\t\n\r\x01]')) AS delimiter_count
FROM cells
GROUP BY ALL
