WITH ${raw}, ${tools}, ${filled}
SELECT * FROM filled
