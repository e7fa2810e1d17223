WITH RECURSIVE links AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_code) AS share
    FROM (${basket_partners})
),
products AS (SELECT product_code, count(*) AS partner_count FROM links GROUP BY product_code),
scores AS (
    SELECT 0 AS iteration, product_code, 1 / count(*) OVER () AS score FROM products
    UNION ALL
    SELECT
        iteration + 1,
        partner_code,
        0.15 / (SELECT count(*) FROM products) + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_code)
    WHERE iteration < 20
    GROUP BY iteration, partner_code
)
SELECT product_code, partner_count, score
FROM scores JOIN products USING (product_code)
WHERE iteration = 20
