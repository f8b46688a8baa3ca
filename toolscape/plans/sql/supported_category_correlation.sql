WITH ${raw}, ${tools}, ${features_mart}
SELECT category, tool_count, avg_features, avg_rating, corr_features_rating FROM features_mart WHERE tool_count >= 5
