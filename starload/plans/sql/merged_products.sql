-- One merge. The enclosing statement defines `stored`, `members` and the one-row `this_load`.
WITH revised AS (
    SELECT s.* REPLACE (
        if(
            s.expiry_date = DATE '2050-01-01' AND (
                m.product_code IS NULL
                OR m.product_name IS DISTINCT FROM s.product_name
                OR m.product_category IS DISTINCT FROM s.product_category
            ),
            (SELECT load_day FROM this_load),
            s.expiry_date
        ) AS expiry_date
    )
    FROM stored AS s LEFT JOIN members AS m ON s.product_code = m.product_code
)
SELECT * FROM revised
UNION ALL
SELECT
    (SELECT coalesce(max(product_sk), 0) FROM stored) + row_number() OVER (ORDER BY product_code),
    m.*,
    (SELECT coalesce(max(version), 0) + 1 FROM stored WHERE product_code = m.product_code),
    (SELECT load_day FROM this_load),
    DATE '2050-01-01'
FROM members AS m
WHERE product_code NOT IN (SELECT product_code FROM revised WHERE expiry_date = DATE '2050-01-01')
