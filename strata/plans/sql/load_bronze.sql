SELECT t.table_name,
       CAST(count(a.file_name) AS BIGINT) AS files,
       CAST(coalesce(sum(CASE WHEN a.accepted THEN a.data_lines - a.bad_lines ELSE 0 END), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN a.accepted THEN a.bad_lines ELSE 0 END), 0) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE NOT a.accepted) AS BIGINT) AS failed_files
FROM (VALUES ('cust_info', 'crm_cust_info'), ('prd_info', 'crm_prd_info'), ('sales_details', 'crm_sales_details'),
             ('cust_az12', 'erp_cust_az12'), ('loc_a101', 'erp_loc_a101'), ('px_cat_g1v2', 'erp_px_cat_g1v2'))
     AS t(kind, table_name)
LEFT JOIN extract_audit a ON a.kind = t.kind
GROUP BY t.table_name
