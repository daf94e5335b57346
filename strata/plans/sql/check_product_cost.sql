SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
