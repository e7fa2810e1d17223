WITH versions AS (${both_dimensions}),
overlapping AS (
    SELECT DISTINCT dimension, natural_key, true AS has_overlap
    FROM versions AS a JOIN versions AS b USING (dimension, natural_key)
    WHERE a.sk < b.sk
        AND greatest(a.effective_date, b.effective_date) < least(a.expiry_date, b.expiry_date)
),
members AS (
    SELECT
        dimension,
        natural_key,
        count(*) AS version_count,
        count(*) FILTER (expiry_date = DATE '2050-01-01') > 1 AS multiple_open,
        count(has_overlap) > 0 AS overlap,
        bool_or(effective_date >= expiry_date) AS empty_interval,
        list(version::BIGINT ORDER BY version) <> range(1, count(*) + 1) AS version_sequence,
        count(DISTINCT [name]) > 1 AS name_mismatch
    FROM versions LEFT JOIN overlapping USING (dimension, natural_key)
    GROUP BY dimension, natural_key
)
SELECT dimension, natural_key, problem, version_count
FROM members
UNPIVOT (
    found FOR problem IN (multiple_open, overlap, empty_interval, version_sequence, name_mismatch)
)
WHERE found
