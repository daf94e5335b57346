WITH s AS (
  SELECT product_key, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales FROM fact_sales
  WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(sales_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY s.sales DESC, s.product_key) AS INTEGER) AS sales_rank, s.product_key,
       p.product_number, p.product_name, s.sales
FROM s LEFT JOIN dim_products p ON p.product_key = s.product_key
ORDER BY s.sales DESC, s.product_key LIMIT 10
