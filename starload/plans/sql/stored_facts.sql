-- The given sales facts as a warehouse stores them.
SELECT * EXCLUDE (load_batch) REPLACE (order_date::VARCHAR AS order_date) FROM fact_sales_order
