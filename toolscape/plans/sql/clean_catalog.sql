WITH ${raw}, ${tools}, ${clean}
SELECT * FROM clean
