WITH ${current_catalog}, tools AS (SELECT * FROM current_catalog), ${category_mart}
SELECT * FROM category_mart
