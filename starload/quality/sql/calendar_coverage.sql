WITH ordered AS (
    SELECT order_date::DATE AS date, count(*) AS n FROM sales_order
    WHERE date BETWEEN '2010-01-01' AND '2050-01-01' GROUP BY ALL
),
entered AS (
    SELECT entry_date::DATE AS date, count(*) AS n FROM sales_order
    WHERE date BETWEEN '2010-01-01' AND '2050-01-01' GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (FROM ordered UNION ALL FROM entered)
)
SELECT
    (date - DATE '2010-01-01' + 1)::INT AS date_sk,
    date,
    month(date)::TINYINT AS month,
    monthname(date) AS month_name,
    quarter(date)::TINYINT AS quarter,
    year(date)::INT AS year,
    coalesce(ordered.n, 0) AS lines_ordered,
    coalesce(entered.n, 0) AS lines_entered
FROM days LEFT JOIN ordered USING (date) LEFT JOIN entered USING (date)
