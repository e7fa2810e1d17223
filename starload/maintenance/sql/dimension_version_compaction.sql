WITH compared AS (
    SELECT
        *,
        lag(expiry_date) OVER in_order IS DISTINCT FROM effective_date
            OR lag(product_name) OVER in_order IS DISTINCT FROM product_name
            OR lag(product_category) OVER in_order IS DISTINCT FROM product_category AS starts_run
    FROM dim_product
    WINDOW in_order AS (PARTITION BY product_code ORDER BY effective_date, product_sk)
),
runs AS (
    SELECT
        *,
        sum(starts_run::INT) OVER (
            PARTITION BY product_code ORDER BY effective_date, product_sk
        )::INT AS run
    FROM compared
)
SELECT
    product_sk,
    product_code,
    first_value(product_sk) OVER one_run AS kept_sk,
    run AS version,
    first_value(runs.effective_date) OVER one_run AS effective_date,
    last_value(runs.expiry_date) OVER one_run AS expiry_date
FROM runs
WINDOW one_run AS (
    PARTITION BY product_code, run ORDER BY runs.effective_date, product_sk
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
