SELECT *, count(*) AS copies FROM sales_order GROUP BY ALL
