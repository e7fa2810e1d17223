-- One merge. The enclosing statement defines `stored`, `members` and the one-row `this_load`.
WITH revised AS (
    SELECT s.* REPLACE (
        if(m.customer_number IS NULL, s.customer_name, m.customer_name) AS customer_name,
        if(
            s.expiry_date = DATE '2050-01-01' AND (
                m.customer_number IS NULL
                OR m.customer_street_address IS DISTINCT FROM s.customer_street_address
            ),
            (SELECT load_day FROM this_load),
            s.expiry_date
        ) AS expiry_date
    )
    FROM stored AS s LEFT JOIN members AS m ON s.customer_number = m.customer_number
)
SELECT * FROM revised
UNION ALL
SELECT
    (SELECT coalesce(max(customer_sk), 0) FROM stored)
        + row_number() OVER (ORDER BY customer_number),
    m.*,
    (SELECT coalesce(max(version), 0) + 1 FROM stored WHERE customer_number = m.customer_number),
    (SELECT load_day FROM this_load),
    DATE '2050-01-01'
FROM members AS m
WHERE customer_number NOT IN (
    SELECT customer_number FROM revised WHERE expiry_date = DATE '2050-01-01'
)
