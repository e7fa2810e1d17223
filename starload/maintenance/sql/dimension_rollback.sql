SELECT * REPLACE (
    if(expiry_date > DATE '2024-01-31', DATE '2050-01-01', expiry_date) AS expiry_date
)
FROM dim_product
WHERE effective_date <= DATE '2024-01-31'
