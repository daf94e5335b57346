SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
