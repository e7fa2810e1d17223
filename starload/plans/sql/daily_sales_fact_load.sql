SELECT
    order_number AS order_sk,
    customer_sk,
    product_sk,
    (order_day - DATE '2010-01-01' + 1)::INT AS order_date_sk,
    order_amount,
    order_day::VARCHAR AS order_date
FROM (${lines_with_versions})
WHERE order_day = (SELECT max(current_load) FROM cdc_time)
    AND entry_date >= order_day AND entry_date < (SELECT max(last_load) FROM cdc_time)
    AND order_number IN (SELECT order_sk FROM dim_order)
    AND customer_sk IS NOT NULL AND product_sk IS NOT NULL
