SELECT date_trunc('month', f.order_date)::DATE AS month, p.category, p.product_key IS NOT NULL AS known_product,
       count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.quantity * p.cost) AS DECIMAL(38,2)) AS cost,
       CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS DECIMAL(38,2)) AS margin
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3
