SELECT date_trunc('month', cst_create_date)::DATE AS month, count(*) AS new_customers,
       count(*) FILTER (WHERE cst_id IN (SELECT sls_cust_id FROM silver_sales WHERE sls_cust_id IS NOT NULL)) AS buyers
FROM silver_customers GROUP BY 1
