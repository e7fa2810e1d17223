-- The members of the most recent customer extract.
SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot)
