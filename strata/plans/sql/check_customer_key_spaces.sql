SELECT cst_key FROM silver_customers WHERE rtrim(cst_key, ' ') <> trim(cst_key, ' ')
