WITH split AS (SELECT line_id, string_split(line_text, chr(9)) AS f FROM customer_text)
SELECT
    (SELECT coalesce(max(customer_number), 0) FROM customer_snapshot)
        + row_number() OVER (ORDER BY line_id) AS customer_number,
    f[2] AS customer_name,
    f[3] AS customer_street_address,
    f[4]::INT AS customer_zip_code,
    f[5] AS customer_city,
    f[6] AS customer_state,
    line_id
FROM split
WHERE len(f) = 6 AND NOT list_contains(f[2:6], '\N') AND regexp_full_match(f[4], '[0-9]{1,9}')
    AND length(f[2]) <= 128 AND length(f[3]) <= 256 AND length(f[5]) <= 32 AND length(f[6]) <= 32
