SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
