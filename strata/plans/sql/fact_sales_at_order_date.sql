WITH versions AS (
  SELECT upper(rtrim(substring(prd_key, 7), ' ')) AS number, prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         CAST(coalesce(prd_cost, 0) AS DECIMAL(18,2)) AS cost, prd_start_dt AS started
  FROM crm_prd_info
),
lines AS (SELECT *, row_number() OVER () AS line FROM silver_sales)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id, sls_order_dt AS order_date,
       sls_quantity AS quantity, sls_sales AS sales_amount, prd_id AS product_id, cat_id AS category_id, cost,
       sls_sales - sls_quantity * cost AS margin
FROM lines LEFT JOIN versions
  ON number = upper(rtrim(sls_prd_key, ' ')) AND sls_order_dt IS NOT NULL
  AND (started IS NULL OR CAST(started AS DATE) <= sls_order_dt)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY started DESC NULLS LAST, prd_id DESC NULLS LAST,
                           cost DESC NULLS LAST, cat_id DESC NULLS LAST) = 1
