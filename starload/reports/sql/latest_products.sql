-- Each product's most recent version, open or not.
FROM dim_product
QUALIFY row_number() OVER (
    PARTITION BY product_code ORDER BY effective_date DESC, product_sk DESC
) = 1
