-- The number in a version that is stored as text; 0 if it is malformed.
coalesce(try_cast(regexp_extract(version, '^([0-9]{1,9})(\.0)?\z', 1) AS INT), 0)
