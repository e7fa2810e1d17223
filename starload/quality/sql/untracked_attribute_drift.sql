WITH compared AS (
    SELECT
        customer_sk,
        unnest(['customer_zip_code', 'customer_city', 'customer_state']) AS column_name,
        customer_number,
        unnest([d.customer_zip_code::VARCHAR, d.customer_city, d.customer_state]) AS stored_value,
        unnest([m.customer_zip_code::VARCHAR, m.customer_city, m.customer_state]) AS source_value
    FROM dim_customer AS d JOIN (${latest_customers}) AS m USING (customer_number)
    WHERE expiry_date = DATE '2050-01-01'
        AND d.customer_street_address IS NOT DISTINCT FROM m.customer_street_address
)
FROM compared WHERE stored_value IS DISTINCT FROM source_value
