WITH ${raw}, ${tools}, ${features_mart}
SELECT category, max_features FROM features_mart
