WITH RECURSIVE links AS (
    FROM (${basket_partners})
    WHERE pair_orders >= 3 AND 5 * pair_orders >= orders + partner_orders - pair_orders
),
reached AS (
    SELECT product_code, product_code AS origin FROM (${basket_items})
    UNION
    SELECT partner_code, origin FROM reached JOIN links USING (product_code)
    WHERE origin < partner_code
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_code, min(origin) AS group_id FROM reached GROUP BY product_code)
