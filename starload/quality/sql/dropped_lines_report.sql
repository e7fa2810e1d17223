WITH classified AS (
    SELECT
        * EXCLUDE (order_day, customer_sk, product_sk),
        CASE
            WHEN customer_number IS NULL OR product_code IS NULL
                OR order_date IS NULL OR entry_date IS NULL THEN 'missing_value'
            WHEN order_day < DATE '2010-01-01' OR order_day > DATE '2050-01-01'
                THEN 'outside_calendar'
            WHEN NOT (order_day <= entry_date AND entry_date < DATE '2050-01-01')
                THEN 'outside_window'
            WHEN customer_number NOT IN (SELECT customer_number FROM dim_customer)
                THEN 'unknown_customer'
            WHEN customer_sk IS NULL THEN 'no_customer_version'
            WHEN product_code NOT IN (SELECT product_code FROM dim_product) THEN 'unknown_product'
            WHEN product_sk IS NULL THEN 'no_product_version'
        END AS reason
    FROM (${lines_with_versions})
)
FROM classified WHERE reason IS NOT NULL
