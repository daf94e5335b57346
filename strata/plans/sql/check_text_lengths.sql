SELECT * FROM (
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) FILTER (WHERE length(cst_key) > 50) AS over_long FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) FILTER (WHERE length(cst_firstname) > 50) AS over_long FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) FILTER (WHERE length(cst_lastname) > 50) AS over_long FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) FILTER (WHERE length(cst_marital_status) > 50) AS over_long FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) FILTER (WHERE length(cst_gndr) > 50) AS over_long FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) FILTER (WHERE length(prd_key) > 50) AS over_long FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) FILTER (WHERE length(prd_nm) > 100) AS over_long FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) FILTER (WHERE length(prd_line) > 50) AS over_long FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) FILTER (WHERE length(sls_ord_num) > 50) AS over_long FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) FILTER (WHERE length(sls_prd_key) > 50) AS over_long FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) FILTER (WHERE length(cid) > 50) AS over_long FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) FILTER (WHERE length(gen) > 50) AS over_long FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) FILTER (WHERE length(cid) > 50) AS over_long FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) FILTER (WHERE length(cntry) > 50) AS over_long FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE length(id) > 50) AS over_long FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) FILTER (WHERE length(cat) > 50) AS over_long FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) FILTER (WHERE length(subcat) > 50) AS over_long FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) FILTER (WHERE length(maintenance) > 50) AS over_long FROM erp_px_cat_g1v2
) WHERE over_long > 0
