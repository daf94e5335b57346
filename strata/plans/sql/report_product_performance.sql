WITH per AS (
  SELECT p.product_key, p.product_number, p.category, p.cost, CAST(sum(f.quantity) AS BIGINT) AS units,
         CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_key, p.product_number, p.category, p.cost)
SELECT product_key, product_number, category, units, sales,
       CAST(sales - units * cost AS DECIMAL(38,2)) AS margin,
       CAST(rank() OVER (PARTITION BY category ORDER BY sales DESC NULLS LAST) AS INTEGER) AS category_rank
FROM per
