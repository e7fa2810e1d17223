WITH compared AS (
    SELECT
        new.customer_number,
        new.version,
        old.customer_sk,
        unnest([
            CASE
                WHEN new.customer_number NOT IN (SELECT customer_number FROM dim_customer)
                    THEN 'add_member'
                WHEN old.customer_sk IS NULL THEN 'add_version'
                WHEN old.expiry_date = new.expiry_date THEN NULL
                WHEN new.customer_number IN (
                    SELECT customer_number FROM customer_snapshot WHERE snapshot_date = '2024-03-01'
                ) THEN 'expire_changed'
                ELSE 'expire_deleted'
            END,
            CASE
                WHEN old.customer_sk IS NOT NULL
                    AND old.customer_name IS DISTINCT FROM new.customer_name THEN 'overwrite'
            END
        ]) AS action
    FROM (${customer_dimension_load}) AS new
    LEFT JOIN dim_customer AS old ON old.customer_sk = new.customer_sk
)
FROM compared WHERE action IS NOT NULL
