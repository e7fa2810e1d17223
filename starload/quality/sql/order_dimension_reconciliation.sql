WITH staged AS (
    SELECT
        order_number,
        min(order_date::DATE) AS staged_date,
        list([order_date::DATE]) AS days,
        count(*) AS n,
        bool_or(entry_date < DATE '2024-03-01') AS is_due
    FROM sales_order GROUP BY order_number
)
SELECT
    coalesce(staged.order_number, order_sk) AS order_number,
    CASE
        WHEN order_sk IS NULL THEN if(is_due, 'missing_in_dimension', NULL)
        WHEN n IS NULL THEN 'missing_in_staging'
        WHEN NOT list_contains(days, [effective_date]) THEN 'date_mismatch'
    END AS problem,
    effective_date AS stored_date,
    staged_date,
    coalesce(n, 0) AS line_count
FROM staged FULL JOIN dim_order ON staged.order_number = order_sk
WHERE problem IS NOT NULL
