WITH ${raw}, ${tools}, ${category_mart}
SELECT category, sort_no, tool_count, avg_rating, sort_no <= 5 AS in_summary FROM category_mart WHERE sort_no <= 15
