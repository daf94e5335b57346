SELECT f.*,
       c.customer_key AS dim_customer_key, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
       c.marital_status, c.gender, c.birthday, c.create_date,
       p.product_key AS dim_product_key, p.product_id, p.product_number, p.product_name, p.category_id, p.category,
       p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
