WITH loads AS (SELECT step, DATE '2024-02-29' + step::INT AS load_day FROM range(1, 6) AS r (step)),
dim_customer AS (${customers_after_loads}),
dim_product AS (${products_after_loads})
FROM (${fact_history_backfill})
WHERE order_date BETWEEN '2024-03-01' AND '2024-03-05'
