WITH split AS (SELECT line_id, string_split(line_text, chr(9)) AS f FROM customer_text),
checked AS (
    SELECT
        *,
        CASE
            WHEN len(f) IS DISTINCT FROM 6 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_key'
            WHEN NOT regexp_full_match(f[4], '\\N|[0-9]{1,9}') THEN 'bad_zip'
        END AS problem,
        row_number() OVER (PARTITION BY problem, try_cast(f[1] AS BIGINT) ORDER BY line_id) AS nth
    FROM split
),
classified AS (
    SELECT
        line_id,
        coalesce(problem, if(nth = 1, 'ok', 'duplicate')) AS status,
        if(status = 'ok', [nullif(x, '\N') FOR x IN f], NULL) AS accepted
    FROM checked
)
SELECT
    line_id,
    status,
    accepted[1]::BIGINT AS customer_number,
    accepted[2] AS customer_name,
    accepted[3] AS customer_street_address,
    accepted[4]::INT AS customer_zip_code,
    accepted[5] AS customer_city,
    accepted[6] AS customer_state
FROM classified
