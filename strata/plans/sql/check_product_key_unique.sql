SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1
