WITH split AS (SELECT line_id, string_split(line_text, chr(9)) AS f FROM order_text),
checked AS (
    SELECT
        *,
        CASE
            WHEN len(f) IS DISTINCT FROM 6 THEN 'field_count'
            WHEN NOT list_bool_and(
                [x = '\N' OR regexp_full_match(x, '[0-9]{1,18}') FOR x IN f[1:3]]
                || [
                    x = '\N' OR (
                        regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.0)?')
                        AND x NOT LIKE '0000%' AND try_cast(x AS TIMESTAMP) IS NOT NULL
                    )
                    FOR x IN f[4:5]
                ]
                || [f[6] = '\N' OR regexp_full_match(f[6], '-?[0-9]{1,16}(\.[0-9]{1,2})?')]
            ) THEN 'bad_value'
            WHEN list_contains(f, '\N') THEN 'missing_value'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', f, NULL) AS accepted
    FROM split
)
SELECT
    line_id,
    status,
    accepted[1]::BIGINT AS order_number,
    accepted[2]::BIGINT AS customer_number,
    accepted[3]::BIGINT AS product_code,
    accepted[4]::TIMESTAMP AS order_date,
    accepted[5]::TIMESTAMP AS entry_date,
    accepted[6]::DECIMAL(18, 2) AS order_amount
FROM checked
