FROM dim_order
UNION ALL
SELECT order_number, order_number, 1, min(order_date::DATE), DATE '2050-01-01'
FROM sales_order
WHERE entry_date >= DATE '2024-03-01' AND entry_date < DATE '2050-01-01'
    AND order_number NOT IN (SELECT order_sk FROM dim_order)
GROUP BY order_number
