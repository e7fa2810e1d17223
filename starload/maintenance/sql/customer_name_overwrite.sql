SELECT
    customer_sk, customer_number, version, d.customer_name AS old_name, m.customer_name AS new_name
FROM dim_customer AS d JOIN (${latest_customers}) AS m USING (customer_number)
WHERE old_name IS DISTINCT FROM new_name
