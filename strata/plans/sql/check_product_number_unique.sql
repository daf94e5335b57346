SELECT min(product_number) AS product_number, count(*) AS duplicate_count FROM dim_products
GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1
