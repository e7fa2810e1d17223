WITH numbered AS (
    SELECT
        *,
        sum(regexp_matches(line_text, '^[0-9]+\t')::INT) OVER (
            PARTITION BY file_name ORDER BY line_id
        ) AS record
    FROM customer_text
    WHERE line_text IS NOT NULL
)
SELECT
    min(line_id) AS first_line_id,
    file_name,
    count(*) AS line_count,
    string_agg(line_text, ' ' ORDER BY line_id) AS record_text,
    len(string_split(record_text, chr(9))) = 6 AS is_complete
FROM numbered
GROUP BY file_name, record
