SELECT min(cntry) AS cntry FROM silver_locations GROUP BY upper(rtrim(cntry, ' ')) ORDER BY upper(rtrim(cntry, ' ')) NULLS FIRST
