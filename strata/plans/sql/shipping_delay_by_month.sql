SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS shipped_late
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
