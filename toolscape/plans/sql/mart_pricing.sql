WITH ${raw}, ${tools}, ${pricing_mart}
SELECT * FROM pricing_mart
