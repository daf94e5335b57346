SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS row_count FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS raw_value, count(*) AS row_count FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS raw_value, count(*) AS row_count FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS raw_value, count(*) AS row_count FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS raw_value, count(*) AS row_count FROM erp_loc_a101 GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS raw_value, count(*) AS row_count FROM erp_px_cat_g1v2 GROUP BY maintenance
