WITH facts AS (${fact_history_backfill})
${pairs_of_facts}
