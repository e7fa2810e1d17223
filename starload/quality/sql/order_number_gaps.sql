WITH neighbours AS (
    SELECT order_number AS below, lead(order_number) OVER (ORDER BY order_number) AS above
    FROM sales_order
)
SELECT below + 1 AS gap_start, above - 1 AS gap_end, above - below - 1 AS missing_count
FROM neighbours
WHERE above > below + 1
