SELECT
    order_number AS order_sk,
    customer_sk,
    product_sk,
    (order_day - DATE '2010-01-01' + 1)::INT AS order_date_sk,
    order_amount,
    order_day::VARCHAR AS order_date
FROM (${resolved_sales})
