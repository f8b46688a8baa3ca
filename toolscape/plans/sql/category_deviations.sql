WITH ${raw}, ${tools}, ${features_mart}
SELECT category, std_rating FROM features_mart
