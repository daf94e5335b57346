SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
