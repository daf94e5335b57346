-- Age in completed years on 2025-01-01.
WITH seg AS (
  SELECT customer_key, country, gender,
         CASE WHEN birthday IS NULL THEN 'Unknown'
              WHEN (2025 - year(birthday) - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END) < 25 THEN 'under 25'
              WHEN (2025 - year(birthday) - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END) < 35 THEN '25-34'
              WHEN (2025 - year(birthday) - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END) < 45 THEN '35-44'
              WHEN (2025 - year(birthday) - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END) < 55 THEN '45-54'
              WHEN (2025 - year(birthday) - CASE WHEN month(birthday) > 1 OR (month(birthday) = 1 AND day(birthday) > 1) THEN 1 ELSE 0 END) < 65 THEN '55-64'
              ELSE '65 and over' END AS age_band
  FROM dim_customers),
sizes AS (SELECT country, gender, age_band, count(*) AS customers FROM seg GROUP BY ALL),
bought AS (
  SELECT s.country, s.gender, s.age_band, count(DISTINCT f.customer_key) AS buyers,
         count(DISTINCT f.order_number) AS orders, CAST(sum(f.sales_amount) AS DECIMAL(28,2)) AS sales
  FROM fact_sales f JOIN seg s ON f.customer_key = s.customer_key GROUP BY ALL)
SELECT z.country, z.gender, z.age_band, z.customers, coalesce(b.buyers, 0) AS buyers,
       coalesce(b.orders, 0) AS orders, b.sales
FROM sizes z LEFT JOIN bought b
  ON z.country IS NOT DISTINCT FROM b.country AND z.gender IS NOT DISTINCT FROM b.gender
 AND z.age_band IS NOT DISTINCT FROM b.age_band
