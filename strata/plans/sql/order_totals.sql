SELECT sls_ord_num, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units,
       CAST(sum(sls_sales) AS DECIMAL(28,2)) AS sales, min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS last_ship_date, count(DISTINCT sls_cust_id) AS customers
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
