SELECT customer_id, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
