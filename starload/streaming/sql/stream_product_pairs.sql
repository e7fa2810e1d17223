WITH used AS (
    SELECT *, order_date::DATE AS order_day FROM sales_order
    WHERE DATE '2010-01-01' <= order_day AND order_day <= entry_date
        AND entry_date < DATE '2050-01-01'
)
SELECT
    order_number,
    order_day,
    a.product_code AS product_code1,
    a.order_amount AS amount1,
    b.product_code AS product_code2,
    b.order_amount AS amount2,
    greatest(a.entry_date, b.entry_date) AS paired_at
FROM used AS a JOIN used AS b USING (order_number, order_day)
WHERE a.product_code < b.product_code
