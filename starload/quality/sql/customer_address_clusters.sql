WITH RECURSIVE residents AS (
    SELECT DISTINCT
        customer_number,
        customer_zip_code AS zip,
        translate(
            trim(customer_street_address, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS street
    FROM dim_customer
    WHERE zip IS NOT NULL AND street <> ''
),
links AS (
    SELECT DISTINCT a.customer_number AS here, b.customer_number AS there
    FROM residents AS a JOIN residents AS b USING (zip, street)
),
reached AS (
    SELECT customer_number, customer_number AS origin FROM dim_customer
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_number WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_number, min(origin) AS cluster_id FROM reached GROUP BY customer_number)
