SELECT c.customer_key, c.customer_id, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id
