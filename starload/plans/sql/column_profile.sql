-- The types and counts of the columns of `filled`, which the enclosing statement defines.
UNPIVOT (
    SELECT {
        data_type: replace(replace(replace(lower(typeof(min(COLUMNS(*)))),
            'varchar', 'string'), 'integer', 'int'), 'timestamp', 'timestamp_ntz'),
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*))
    } AS '\0'
    FROM filled
) ON COLUMNS(*) INTO NAME column_name VALUE profile
