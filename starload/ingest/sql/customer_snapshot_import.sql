SELECT * REPLACE (
    regexp_replace(customer_name, '[\n\r\x01\t]', ' ', 'g') AS customer_name,
    regexp_replace(customer_street_address, '[\n\r\x01\t]', ' ', 'g') AS customer_street_address,
    regexp_replace(customer_city, '[\n\r\x01\t]', ' ', 'g') AS customer_city,
    regexp_replace(customer_state, '[\n\r\x01\t]', ' ', 'g') AS customer_state
)
FROM (${latest_customers})
