WITH ${raw}, ${tools}, ${features_mart}
SELECT category, avg_features, avg_rating FROM features_mart
