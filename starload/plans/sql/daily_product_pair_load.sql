WITH facts AS (${daily_sales_fact_load})
${pairs_of_facts}
