SELECT
    product_code AS product_code1,
    partner_code AS product_code2,
    pair_orders AS estimated_orders,
    sum(pair_orders) OVER ()::BIGINT AS total_pairs
FROM (${basket_partners})
WHERE product_code < partner_code
QUALIFY pair_orders * 10000 >= total_pairs
