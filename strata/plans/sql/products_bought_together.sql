WITH items AS (
  SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
  FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
orders AS (SELECT product, count(*) AS n FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       any_value(oa.n) AS orders_a, any_value(ob.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT ord) FROM items) / (any_value(oa.n)::DOUBLE * any_value(ob.n)) AS lift
FROM items a JOIN items b ON a.ord = b.ord AND a.product < b.product
JOIN orders oa ON oa.product = a.product JOIN orders ob ON ob.product = b.product
GROUP BY a.product, b.product
