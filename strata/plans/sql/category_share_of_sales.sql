SELECT p.category, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.sales_amount) AS DOUBLE) / (SELECT CAST(sum(sales_amount) AS DOUBLE) FROM fact_sales) AS share
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category
