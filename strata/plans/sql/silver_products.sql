SELECT * FROM silver_products
