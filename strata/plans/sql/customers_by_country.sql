SELECT country, count(DISTINCT customer_id) AS customers FROM dim_customers GROUP BY country
