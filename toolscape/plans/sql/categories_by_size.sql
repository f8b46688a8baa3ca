WITH ${raw}, ${tools}
SELECT category, count(tool_name) AS tool_count, count(*) AS row_count,
    row_number() OVER (ORDER BY tool_count DESC, category) AS sort_no
FROM tools WHERE category IS NOT NULL GROUP BY 1
