WITH repaired AS (
  SELECT *, CAST(sls_quantity * CASE WHEN coalesce(sls_price, 0) <> 0 THEN abs(sls_price) WHEN sls_sales > 0 THEN sls_sales ELSE 0 END
                 AS DECIMAL(18,2)) AS cleaned
  FROM crm_sales_details
),
products AS (SELECT upper(rtrim(product_number, ' ')) AS product, count(*) AS n FROM dim_products GROUP BY 1),
customers AS (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY 1)
SELECT CASE WHEN sls_quantity IS NULL THEN 'quantity missing'
            WHEN coalesce(sls_price, 0) = 0 THEN 'price missing'
            WHEN sls_sales IS NULL THEN 'amount missing'
            WHEN sls_sales <> cleaned THEN 'amount corrected'
            ELSE 'unchanged' END AS cause,
       count(*) AS lines, coalesce(sum(sls_sales), 0) AS raw_sales, coalesce(sum(cleaned), 0) AS cleaned_sales,
       coalesce(sum(cleaned * coalesce(products.n, 1) * coalesce(customers.n, 1)), 0) AS star_schema_sales
FROM repaired LEFT JOIN products ON product = upper(rtrim(sls_prd_key, ' ')) LEFT JOIN customers ON customer_id = sls_cust_id
GROUP BY cause
