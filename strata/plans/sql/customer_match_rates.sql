WITH d AS (
  SELECT c.cst_id, (SELECT count(*) FROM silver_demographics e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS m
  FROM silver_customers c),
l AS (
  SELECT c.cst_id, (SELECT count(*) FROM silver_locations e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS m
  FROM silver_customers c)
SELECT 'demographics' AS source, count(*) AS customers, count(*) FILTER (WHERE m >= 1) AS matched_customers,
       count(*) FILTER (WHERE m >= 2) AS multi_matched_customers,
       (SELECT count(*) FROM silver_demographics) AS erp_rows,
       (SELECT count(*) FROM silver_demographics e WHERE NOT EXISTS (
          SELECT 1 FROM silver_customers c WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS unmatched_erp_rows
FROM d
UNION ALL
SELECT 'locations', count(*), count(*) FILTER (WHERE m >= 1), count(*) FILTER (WHERE m >= 2),
       (SELECT count(*) FROM silver_locations),
       (SELECT count(*) FROM silver_locations e WHERE NOT EXISTS (
          SELECT 1 FROM silver_customers c WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))))
FROM l
