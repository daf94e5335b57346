SELECT * FROM silver_locations
