SELECT
    *,
    CASE
        WHEN entry_date < DATE '2024-03-01' THEN 1
        WHEN entry_date < DATE '2024-03-04' THEN 2
        ELSE 3
    END AS import_run
FROM sales_order
WHERE entry_date > TIMESTAMP '1900-01-01'
