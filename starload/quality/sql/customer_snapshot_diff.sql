WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
    FROM customer_snapshot GROUP BY snapshot_date
),
earlier AS (
    SELECT DISTINCT s.* REPLACE (next_day AS snapshot_date)
    FROM customer_snapshot AS s JOIN days USING (snapshot_date) WHERE next_day IS NOT NULL
),
later AS (
    SELECT DISTINCT * FROM customer_snapshot WHERE snapshot_date IN (SELECT next_day FROM days)
)
SELECT
    customer_number,
    snapshot_date,
    CASE
        WHEN a.customer_number IS NULL THEN 'insert'
        WHEN b.customer_number IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_type,
    change_type = 'update' AND a.customer_name IS DISTINCT FROM b.customer_name AS name_changed,
    change_type = 'update' AND a.customer_street_address IS DISTINCT FROM b.customer_street_address
        AS address_changed,
    change_type = 'update' AND (
        a.customer_zip_code IS DISTINCT FROM b.customer_zip_code
        OR a.customer_city IS DISTINCT FROM b.customer_city
        OR a.customer_state IS DISTINCT FROM b.customer_state
    ) AS other_changed
FROM earlier AS a FULL JOIN later AS b USING (customer_number, snapshot_date)
WHERE change_type <> 'update' OR name_changed OR address_changed OR other_changed
