SELECT c.country, p.category, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales, count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category
