WITH lowered AS (
    SELECT * REPLACE (least(expiry_date, lead(effective_date) OVER in_order) AS expiry_date)
    FROM dim_customer AS d
    WHERE d.effective_date < d.expiry_date
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY effective_date, customer_sk)
)
SELECT * REPLACE (
    row_number() OVER (PARTITION BY customer_number ORDER BY effective_date)::INT AS version
)
FROM lowered
WHERE effective_date < expiry_date
