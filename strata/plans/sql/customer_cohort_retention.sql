WITH a AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
