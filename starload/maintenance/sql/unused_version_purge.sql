FROM dim_customer AS d
WHERE expiry_date = DATE '2050-01-01' OR EXISTS (
    FROM sales_order AS line
    WHERE line.customer_number = d.customer_number
        AND d.effective_date <= line.order_date::DATE AND line.order_date::DATE < d.expiry_date
)
