SELECT (SELECT count(*) FROM crm_sales_details) AS raw_lines,
       (SELECT count(*) FROM silver_sales) AS silver_lines,
       (SELECT count(*) FROM fact_sales) AS fact_rows,
       (SELECT count(*) FROM fact_sales WHERE product_key IS NULL) AS no_product,
       (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL) AS no_customer,
       (SELECT count(*) FROM silver_sales s
         WHERE coalesce((SELECT count(*) FROM dim_products p
                         WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))), 0) > 1
            OR coalesce((SELECT count(*) FROM dim_customers c WHERE c.customer_id = s.sls_cust_id), 0) > 1) AS multiplied_lines
