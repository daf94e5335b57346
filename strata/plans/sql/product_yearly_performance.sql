WITH y AS (
  SELECT f.product_key, CAST(year(f.order_date) AS INTEGER) AS order_year, min(p.product_number) AS product_number,
         CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT product_key, avg(CAST(sales AS DOUBLE)) AS avg_sales FROM y GROUP BY 1)
SELECT y.product_key, y.order_year, y.product_number, y.sales, a.avg_sales,
       CAST(y.sales AS DOUBLE) - a.avg_sales AS diff_from_avg, p.sales AS previous_sales,
       CAST(y.sales - p.sales AS DECIMAL(29,2)) AS diff_from_previous
FROM y JOIN a ON a.product_key = y.product_key
LEFT JOIN y p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
