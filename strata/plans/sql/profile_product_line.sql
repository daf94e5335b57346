SELECT min(prd_line) AS prd_line FROM silver_products GROUP BY upper(rtrim(prd_line, ' '))
