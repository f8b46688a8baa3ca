WITH ${raw}, ${tools}, ${category_mart}
SELECT category, free_plan_pct FROM category_mart
