SELECT v.file_name, v.line_no,
       nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
       CAST(trim(nullif(f[3], '')) AS BIGINT) AS sls_cust_id,
       CAST(trim(nullif(f[4], '')) AS INTEGER) AS sls_order_dt,
       CAST(trim(nullif(f[5], '')) AS INTEGER) AS sls_ship_dt,
       CAST(trim(nullif(f[6], '')) AS INTEGER) AS sls_due_dt,
       CAST(trim(nullif(f[7], '')) AS DECIMAL(18,2)) AS sls_sales,
       CAST(trim(nullif(f[8], '')) AS INTEGER) AS sls_quantity,
       CAST(trim(nullif(f[9], '')) AS DECIMAL(18,2)) AS sls_price
FROM extract_verdicts v JOIN extract_audit a ON a.file_name = v.file_name
WHERE v.kind = 'sales_details' AND NOT v.bad AND a.accepted
