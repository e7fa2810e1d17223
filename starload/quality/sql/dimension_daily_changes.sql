WITH versions AS (${both_dimensions}),
spans AS (
    SELECT
        dimension,
        min(effective_date) AS first_day,
        greatest(
            max(effective_date) FILTER (effective_date < DATE '2050-01-01'),
            max(expiry_date) FILTER (expiry_date < DATE '2050-01-01')
        ) AS last_day
    FROM versions
    GROUP BY dimension
),
days AS (
    SELECT
        dimension,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM spans
)
SELECT
    dimension,
    calendar_day,
    count(*) FILTER (effective_date = calendar_day) AS versions_opened,
    count(*) FILTER (expiry_date = calendar_day) AS versions_closed,
    count(DISTINCT natural_key) FILTER (
        effective_date <= calendar_day AND calendar_day < expiry_date
    ) AS members_valid
FROM days JOIN versions USING (dimension)
GROUP BY dimension, calendar_day
