-- The customer dimension after one merge per row of `loads` (step, load_day), which the enclosing
-- statement defines. A row of nulls carries the step, so that an empty dimension advances too.
WITH RECURSIVE states AS (
    (SELECT 0::BIGINT AS step, * FROM main.dim_customer UNION ALL BY NAME SELECT 0 AS step)
    UNION ALL
    (
        WITH this_load AS (FROM loads WHERE step = (SELECT max(step) + 1 FROM states)),
        stored AS (SELECT * EXCLUDE (step) FROM states WHERE customer_sk IS NOT NULL),
        members AS (
            SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot
            WHERE snapshot_date = (SELECT load_day FROM this_load)
        )
        SELECT step, merged.* FROM this_load LEFT JOIN (${merged_customers}) AS merged ON true
    )
)
SELECT * EXCLUDE (step) FROM states
WHERE step = (SELECT count(*) FROM loads) AND customer_sk IS NOT NULL
