WITH ${raw}, ${tools}, ${category_mart}
SELECT * FROM category_mart
