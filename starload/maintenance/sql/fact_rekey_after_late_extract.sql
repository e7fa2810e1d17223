WITH merged AS (${customer_dimension_load}),
keyed AS (
    SELECT
        order_number, customer_number, product_code, order_date, order_amount,
        customer_sk AS old_customer_sk,
        (
            SELECT max(m.customer_sk) FROM merged AS m
            WHERE m.customer_number = line.customer_number
                AND m.effective_date <= order_day AND order_day < m.expiry_date
        ) AS new_customer_sk
    FROM (${lines_with_versions}) AS line
)
FROM keyed WHERE old_customer_sk IS DISTINCT FROM new_customer_sk
