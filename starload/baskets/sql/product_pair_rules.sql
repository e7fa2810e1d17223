WITH baskets AS (SELECT count(DISTINCT order_number) FROM (${basket_items}))
SELECT
    product_code AS antecedent,
    partner_code AS consequent,
    pair_orders,
    pair_orders / (FROM baskets) AS support,
    pair_orders / orders AS confidence,
    confidence / (partner_orders / (FROM baskets)) AS lift
FROM (${basket_partners})
WHERE pair_orders >= 5
