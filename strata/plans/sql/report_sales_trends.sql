WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales,
         count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month, m.sales, m.orders, m.units,
       CAST(sum(m.sales) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_sales,
       CAST(m.sales - p.sales AS DECIMAL(38,2)) AS change_from_previous
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
