WITH ${raw}, ${tools}, ${features_mart}
SELECT * FROM features_mart
