SELECT * FROM silver_demographics
