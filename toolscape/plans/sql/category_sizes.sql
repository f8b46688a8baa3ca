WITH ${raw}, ${tools}
SELECT category, count(tool_name) AS tool_count, count(*) AS row_count
FROM tools WHERE category IS NOT NULL GROUP BY 1
