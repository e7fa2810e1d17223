WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
    FROM product_snapshot GROUP BY snapshot_date
),
earlier AS (
    SELECT DISTINCT s.* REPLACE (next_day AS snapshot_date)
    FROM product_snapshot AS s JOIN days USING (snapshot_date) WHERE next_day IS NOT NULL
),
later AS (
    SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date IN (SELECT next_day FROM days)
)
SELECT
    product_code,
    snapshot_date,
    CASE
        WHEN a.product_code IS NULL THEN 'insert'
        WHEN b.product_code IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_type,
    change_type = 'update' AND a.product_name IS DISTINCT FROM b.product_name AS name_changed,
    change_type = 'update' AND a.product_category IS DISTINCT FROM b.product_category
        AS category_changed
FROM earlier AS a FULL JOIN later AS b USING (product_code, snapshot_date)
WHERE change_type <> 'update' OR name_changed OR category_changed
