-- However the lines arrive, the stream ends up with the facts of a batch rebuild.
${fact_history_backfill}
