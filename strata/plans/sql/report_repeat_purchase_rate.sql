WITH a AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_key, min(month) AS first_month FROM a GROUP BY 1)
SELECT a.month, count(*) AS buyers, count(*) FILTER (WHERE a.month > f.first_month) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE a.month > f.first_month) AS DOUBLE) / count(*) AS repeat_share
FROM a JOIN f USING (customer_key)
GROUP BY a.month
