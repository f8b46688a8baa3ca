WITH ${raw}, ${tools}, ${category_mart}
SELECT category, median_starting_price, median_highest_price FROM category_mart
