SELECT * FROM fact_sales WHERE order_date > shipping_date OR order_date > due_date
