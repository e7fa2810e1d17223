WITH sales AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_number) AS cohort_month
    FROM (${resolved_sales})
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_number) AS cohort_size FROM sales GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_number) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS amount
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
