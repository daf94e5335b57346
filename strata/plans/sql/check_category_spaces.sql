SELECT * FROM silver_categories
WHERE rtrim(cat, ' ') <> trim(cat, ' ') OR rtrim(subcat, ' ') <> trim(subcat, ' ') OR rtrim(maintenance, ' ') <> trim(maintenance, ' ')
