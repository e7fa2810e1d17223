SELECT
    row_number() OVER (
        ORDER BY
            entry_date NULLS LAST, order_number, product_code NULLS LAST,
            customer_number NULLS LAST, order_date NULLS LAST, order_amount NULLS LAST
    ) AS row_seq,
    *
FROM sales_order
