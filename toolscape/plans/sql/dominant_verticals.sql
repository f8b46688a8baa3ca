WITH ${raw}, ${tools}, ${dominant}
SELECT * FROM dominant
