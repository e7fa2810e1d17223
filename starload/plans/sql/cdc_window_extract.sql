SELECT *, DATE '2024-03-01' AS current_load, DATE '2050-01-01' AS last_load
FROM sales_order
WHERE entry_date >= current_load AND entry_date < last_load
