SELECT prd_nm FROM silver_products WHERE rtrim(prd_nm, ' ') <> trim(prd_nm, ' ')
