SELECT
    product_code,
    row_number() OVER (PARTITION BY product_code ORDER BY pair_orders DESC, partner_code)::INT
        AS partner_rank,
    partner_code,
    pair_orders
FROM (${basket_partners})
QUALIFY partner_rank <= 5
