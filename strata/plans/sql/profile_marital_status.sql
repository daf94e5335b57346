SELECT min(cst_marital_status) AS cst_marital_status FROM silver_customers GROUP BY upper(rtrim(cst_marital_status, ' '))
