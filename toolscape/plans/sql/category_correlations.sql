WITH ${raw}, ${tools}, ${features_mart}
SELECT category, corr_features_rating FROM features_mart
