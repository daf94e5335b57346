SELECT min(maintenance) AS maintenance FROM silver_categories GROUP BY upper(rtrim(maintenance, ' '))
