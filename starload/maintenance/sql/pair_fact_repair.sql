WITH facts AS (${stored_facts}),
implied AS (${pairs_of_facts}),
stored AS (
    SELECT
        date_sk, customer_sk, order_sk, product_sk1, amount1, product_sk2, amount2,
        order_date::VARCHAR AS order_date
    FROM com_sales_order
),
missing AS (FROM implied EXCEPT ALL FROM stored),
surplus AS (FROM stored EXCEPT ALL FROM implied)
SELECT
    day AS order_date,
    (SELECT count(*) FROM stored WHERE stored.order_date = day) AS pairs_before,
    (SELECT count(*) FROM missing WHERE missing.order_date = day) AS missing_pairs,
    (SELECT count(*) FROM surplus WHERE surplus.order_date = day) AS surplus_pairs,
    day IN (SELECT order_date FROM missing UNION SELECT order_date FROM surplus) AS rebuilt,
    (SELECT count(*) FROM implied WHERE implied.order_date = day) AS pairs_after,
    (
        SELECT coalesce(sum(amount1), 0) + coalesce(sum(amount2), 0)
        FROM implied WHERE implied.order_date = day
    )::DECIMAL(28, 2) AS amount_after
FROM (SELECT order_date FROM facts UNION SELECT order_date FROM stored) AS days (day)
