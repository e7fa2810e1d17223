WITH staged AS (
    SELECT order_date::DATE AS order_day, count(*) AS n, sum(order_amount) AS amount
    FROM sales_order GROUP BY ALL
),
facts AS (
    SELECT
        order_day,
        count(*) AS n,
        sum(order_amount) AS amount,
        count(*) FILTER (entry_date::DATE > order_day) AS late_n,
        sum(order_amount) FILTER (entry_date::DATE > order_day) AS late
    FROM (${resolved_sales}) GROUP BY order_day
)
SELECT
    order_day,
    staged.n AS staged_lines,
    coalesce(staged.amount, 0)::DECIMAL(28, 2) AS staged_amount,
    coalesce(facts.n, 0) AS fact_lines,
    coalesce(facts.amount, 0)::DECIMAL(28, 2) AS fact_amount,
    coalesce(late_n, 0) AS late_lines,
    coalesce(late, 0)::DECIMAL(28, 2) AS late_amount,
    staged_lines - fact_lines AS dropped_lines
FROM staged LEFT JOIN facts USING (order_day)
