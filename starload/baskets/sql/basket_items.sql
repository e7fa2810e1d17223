-- Each product of each order, once.
SELECT DISTINCT order_number, product_code FROM sales_order WHERE product_code IS NOT NULL
