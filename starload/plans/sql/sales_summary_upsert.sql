SELECT
    order_date::DATE AS order_day,
    product_code,
    count(*) AS line_count,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount,
    greatest(max(entry_date::DATE), DATE '2024-02-29') AS last_batch
FROM sales_order
WHERE product_code IS NOT NULL AND order_date IS NOT NULL AND entry_date IS NOT NULL
GROUP BY ALL
