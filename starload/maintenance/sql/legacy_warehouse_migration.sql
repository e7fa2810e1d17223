-- Each legacy fact as often as it was really ordered, resolved against the repaired dimensions.
WITH dim_customer AS (
    SELECT * REPLACE (
        row_number() OVER (ORDER BY effective_date, customer_number) AS customer_sk,
        least(expiry_date, lead(effective_date) OVER in_order) AS expiry_date
    )
    FROM (
        FROM legacy_dim_customer WHERE effective_date < expiry_date
        QUALIFY row_number() OVER (
            PARTITION BY customer_number, effective_date
            ORDER BY ${version_number} DESC, expiry_date DESC
        ) = 1
    )
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY effective_date)
),
dim_product AS (
    SELECT * REPLACE (
        row_number() OVER (ORDER BY effective_date, product_code) AS product_sk,
        least(expiry_date, lead(effective_date) OVER in_order) AS expiry_date
    )
    FROM (
        FROM legacy_dim_product WHERE effective_date < expiry_date
        QUALIFY row_number() OVER (
            PARTITION BY product_code, effective_date
            ORDER BY ${version_number} DESC, expiry_date DESC
        ) = 1
    )
    WINDOW in_order AS (PARTITION BY product_code ORDER BY effective_date)
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sk, customer_sk, product_sk, order_date, order_amount
    ) AS nth
    FROM legacy_fact_sales_order
),
sales_order (order_number, customer_number, product_code, order_date, entry_date, order_amount) AS (
    SELECT order_sk, customer_sk, product_sk, order_date, order_date, order_amount
    FROM numbered AS fact
    WHERE nth = 1 OR nth <= (
        SELECT count(*) FROM main.sales_order AS line
        WHERE order_number = order_sk AND customer_number = customer_sk
            AND product_code = product_sk AND line.order_date::DATE = fact.order_date
            AND line.order_amount IS NOT DISTINCT FROM fact.order_amount
            AND line.order_date::DATE <= entry_date AND entry_date < DATE '2050-01-01'
    )
)
${fact_history_backfill}
