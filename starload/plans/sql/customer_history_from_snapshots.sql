WITH sightings AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_date) AS place FROM customer_snapshot
),
runs AS (
    SELECT
        *,
        place - row_number() OVER (
            PARTITION BY customer_number, customer_street_address ORDER BY place
        ) AS run,
        first_value(customer_name) OVER (PARTITION BY customer_number ORDER BY place DESC) AS name
    FROM sightings
),
firsts AS (
    SELECT *, max(snapshot_date) OVER one_run AS last_seen
    FROM runs
    WINDOW one_run AS (PARTITION BY customer_number, customer_street_address, run)
    QUALIFY place = min(place) OVER one_run
)
SELECT
    row_number() OVER (ORDER BY snapshot_date, customer_number) AS customer_sk,
    customer_number,
    name AS customer_name,
    customer_street_address,
    customer_zip_code,
    customer_city,
    customer_state,
    row_number() OVER (PARTITION BY customer_number ORDER BY place)::INT AS version,
    snapshot_date AS effective_date,
    coalesce(
        (SELECT min(snapshot_date) FROM sightings WHERE snapshot_date > last_seen),
        DATE '2050-01-01'
    ) AS expiry_date
FROM firsts
