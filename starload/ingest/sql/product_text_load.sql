WITH split AS (SELECT *, string_split(line_text, chr(1)) AS f FROM product_text),
checked AS (
    SELECT
        *,
        CASE
            WHEN len(f) = 1 AND len(string_split(line_text, chr(9))) = 3 THEN 'wrong_separator'
            WHEN len(f) IS DISTINCT FROM 3 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_key'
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
    accepted[1]::BIGINT AS product_code,
    accepted[2] AS product_name,
    accepted[3] AS product_category
FROM classified
