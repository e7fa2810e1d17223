WITH sales_order AS (FROM order_quarantine),
facts AS (FROM (${stored_facts}) UNION ALL FROM (${fact_history_backfill}))
SELECT
    order_number, customer_number, product_code, order_date, entry_date, order_amount,
    'loaded' AS outcome,
    customer_sk,
    product_sk,
    (
        SELECT count(*) FROM facts
        WHERE order_sk = line.order_number AND facts.order_date = line.order_day::VARCHAR
            AND facts.product_sk <> line.product_sk
    ) AS pair_count
FROM (${resolved_sales}) AS line
UNION ALL
SELECT *, NULL, NULL, NULL FROM (${dropped_lines_report})
