WITH ${raw}, ${tools}
SELECT 'mart_category' AS mart, sort_no, category AS group_name, NULL AS pricing_tier, tool_count, avg_rating,
    avg_features
FROM (WITH ${category_mart} SELECT * FROM category_mart)
UNION ALL
SELECT 'mart_pricing', sort_no, vertical, pricing_tier, tool_count, avg_rating, avg_features
FROM (WITH ${pricing_mart} SELECT * FROM pricing_mart)
UNION ALL
SELECT 'mart_features', sort_no, category, NULL, tool_count, avg_rating, avg_features
FROM (WITH ${features_mart} SELECT * FROM features_mart)
