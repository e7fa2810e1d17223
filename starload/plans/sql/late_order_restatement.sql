WITH facts AS (SELECT *, entry_date < DATE '2024-03-01' AS is_early FROM (${resolved_sales})),
pairs AS (
    SELECT order_day, count(*) FILTER (a.is_early AND b.is_early) AS early, count(*) AS n
    FROM facts AS a JOIN facts AS b USING (order_number, order_day)
    WHERE a.product_code < b.product_code
    GROUP BY order_day
)
SELECT
    order_day::VARCHAR AS order_date,
    count(*) FILTER (is_early) AS facts_before,
    count(*) AS facts_after,
    coalesce(any_value(pairs.early), 0) AS pairs_before,
    coalesce(any_value(pairs.n), 0) AS pairs_after,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount_after
FROM facts LEFT JOIN pairs USING (order_day)
WHERE order_day < DATE '2024-03-01'
GROUP BY order_day
HAVING facts_after > facts_before
