SELECT facts.* REPLACE (
    coalesce((
        SELECT max(valid.customer_sk)
        FROM dim_customer AS named JOIN dim_customer AS valid USING (customer_number)
        WHERE named.customer_sk = facts.customer_sk
            AND NOT (named.effective_date <= day AND day < named.expiry_date)
            AND valid.effective_date <= day AND day < valid.expiry_date
    ), customer_sk) AS customer_sk,
    coalesce((
        SELECT max(valid.product_sk)
        FROM dim_product AS named JOIN dim_product AS valid USING (product_code)
        WHERE named.product_sk = facts.product_sk
            AND NOT (named.effective_date <= day AND day < named.expiry_date)
            AND valid.effective_date <= day AND day < valid.expiry_date
    ), product_sk) AS product_sk
)
FROM (${stored_facts}) AS facts, LATERAL (SELECT order_date::DATE AS day)
