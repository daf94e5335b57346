SELECT min(gen) AS gen FROM silver_demographics GROUP BY upper(rtrim(gen, ' '))
