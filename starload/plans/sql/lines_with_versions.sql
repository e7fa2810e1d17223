-- Every staged line with the greatest customer and product key valid on its order day, if any.
SELECT
    line.*,
    line.order_date::DATE AS order_day,
    (
        SELECT max(customer_sk) FROM dim_customer AS c
        WHERE c.customer_number = line.customer_number
            AND c.effective_date <= line.order_date::DATE AND line.order_date::DATE < c.expiry_date
    ) AS customer_sk,
    (
        SELECT max(product_sk) FROM dim_product AS p
        WHERE p.product_code = line.product_code
            AND p.effective_date <= line.order_date::DATE AND line.order_date::DATE < p.expiry_date
    ) AS product_sk
FROM sales_order AS line
