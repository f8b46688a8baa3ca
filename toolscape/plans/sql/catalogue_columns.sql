WITH ${raw}
SELECT * FROM raw
