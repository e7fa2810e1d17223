SELECT facts.* REPLACE (coalesce(kept_sk, facts.product_sk) AS product_sk)
FROM (${stored_facts}) AS facts
LEFT JOIN (${dimension_version_compaction}) AS key_map ON key_map.product_sk = facts.product_sk
