SELECT DISTINCT * EXCLUDE (line_id, status) FROM (${order_text_load}) WHERE status = 'ok'
